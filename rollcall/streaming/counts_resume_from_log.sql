SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       sum(response_count * earlier)::BIGINT AS starting_count,
       sum(response_count * (1 - earlier))::BIGINT AS new_count,
       sum(response_count)::BIGINT AS response_count
FROM (SELECT *, 1 AS earlier FROM $current_totals
      UNION ALL BY NAME
      SELECT *, 0 AS earlier FROM $topic_counts)
GROUP BY ALL
