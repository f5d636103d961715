SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       first(response_count ORDER BY batch_id DESC, response_count DESC) AS response_count,
       max(batch_id) AS batch_id, min(batch_id) AS first_batch_id
FROM count_log
GROUP BY ALL
