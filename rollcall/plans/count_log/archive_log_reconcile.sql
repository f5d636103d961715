WITH counts AS (
  SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
         max(response_count) FILTER (source = 'archive') AS archive_count,
         max(response_count) FILTER (source = 'log') AS log_count
  FROM (SELECT *, 'archive' AS source FROM $archive_recount
        UNION ALL BY NAME
        SELECT *, 'log' AS source FROM $current_totals)
  GROUP BY ALL
)
SELECT *, coalesce(log_count, 0) - coalesce(archive_count, 0) AS difference,
       CASE WHEN log_count IS NULL THEN 'not_in_log'
            WHEN archive_count IS NULL THEN 'not_in_archive'
            WHEN difference < 0 THEN 'log_lower' ELSE 'log_higher' END AS status
FROM counts
WHERE archive_count IS DISTINCT FROM log_count
