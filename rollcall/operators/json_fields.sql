-- The same texts with their JSON type and top-level fields. The last of a repeated name wins.
WITH texts AS (SELECT row_number() OVER () AS text_no, * FROM $json_texts),
entries AS (
  SELECT text_no, entry.key, arg_max(entry.value, entry.id) AS content
  FROM texts, json_each(doc) AS entry
  WHERE json_type(doc) = 'OBJECT'
  GROUP BY ALL
),
objects AS (SELECT text_no, json_group_object(key, content) AS fields FROM entries GROUP BY ALL)
SELECT * EXCLUDE (text_no),
       CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(doc)) END AS json_type
FROM texts LEFT JOIN objects USING (text_no)
