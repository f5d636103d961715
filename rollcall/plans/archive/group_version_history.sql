WITH marked AS (
  SELECT *, [group_name, group_country, group_state, group_city, group_lat, group_lon] AS label,
         label IS DISTINCT FROM lag(label) OVER in_order AS changed
  FROM $flat_messages
  WHERE group_id IS NOT NULL AND answered_ms IS NOT NULL
  WINDOW in_order AS (PARTITION BY group_id ORDER BY answered_ms, message_id)
),
numbered AS (
  SELECT *,
         sum(changed::INT) OVER (PARTITION BY group_id ORDER BY answered_ms, message_id) AS number
  FROM marked
),
versions AS (
  SELECT group_id, number::INT AS version_no,
         group_name, group_country, group_state, group_city, group_lat, group_lon,
         epoch_ms(min(answered_ms)) AS valid_from, count(*) AS messages
  FROM numbered
  GROUP BY ALL
)
SELECT * EXCLUDE (messages),
       lead(valid_from) OVER (PARTITION BY group_id ORDER BY version_no) AS valid_to, messages
FROM versions
