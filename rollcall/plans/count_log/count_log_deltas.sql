WITH totals AS (
  SELECT * EXCLUDE (response_count), max(response_count) AS response_count
  FROM count_log GROUP BY ALL
)
SELECT *,
       lag(response_count) OVER (
         PARTITION BY group_name, group_country, group_state, group_city,
                      group_lat, group_lon, response
         ORDER BY batch_id) AS previous_count,
       CASE WHEN previous_count IS NULL OR response_count < previous_count THEN response_count
            ELSE response_count - previous_count END AS added,
       (response_count < previous_count) IS TRUE AS is_reset
FROM totals
