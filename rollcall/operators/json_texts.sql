-- Feed lines and topic payloads, each with doc: its JSON value if it holds exactly one.
-- DuckDB's parser tolerates trailing commas, so they are looked for outside the strings.
SELECT *,
       CASE WHEN json_valid(value)
             AND NOT regexp_matches(regexp_replace(value, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
            THEN value::JSON END AS doc
FROM (SELECT line_id, received_at AS "timestamp", value FROM feed_lines
      UNION ALL BY NAME
      SELECT * FROM $decoded_records)
