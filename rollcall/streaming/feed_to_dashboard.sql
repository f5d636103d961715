WITH totals AS (
  SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
         count(response) AS response_count, max(floor(epoch_us("timestamp") / 20e6)) AS last_slot
  FROM $flat_texts
  WHERE line_id IS NOT NULL AND doc IS NOT NULL
  GROUP BY ALL
)
SELECT row_number() OVER (
         ORDER BY response_count DESC,
                  group_name, group_country, group_state, group_city, group_lat, group_lon, response
       )::INT AS rank_no,
       * EXCLUDE (last_slot),
       CASE WHEN response = 'yes' THEN response_count ELSE 0 END AS yes_response_count,
       CASE WHEN response = 'no' THEN response_count ELSE 0 END AS no_response_count
FROM totals
WHERE last_slot = (SELECT max(last_slot) FROM totals)
QUALIFY rank_no <= 10
