WITH keyed AS (
  SELECT batch_id, response_count,
         (group_name, group_country, group_state, group_city,
          group_lat, group_lon, response) AS key,
         count(DISTINCT response_count) OVER (PARTITION BY batch_id, key) AS totals
  FROM count_log
)
SELECT batch_id, count(*) AS log_rows, count(DISTINCT key) AS key_count,
       count(*) - count(DISTINCT (key, response_count)) AS repeated_rows,
       count(DISTINCT key) FILTER (totals > 1) AS conflicting_keys,
       coalesce(batch_id - lag(batch_id) OVER (ORDER BY batch_id) - 1, 0) AS missing_before,
       batch_id = max(batch_id) OVER () AS is_newest,
       CASE WHEN conflicting_keys > 0 THEN 'mixed'
            WHEN repeated_rows > 0 THEN 'replayed' ELSE 'clean' END AS status
FROM keyed
GROUP BY batch_id
