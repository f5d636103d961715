WITH totals AS (
  SELECT group_name, group_country, group_state, group_city, group_lat, group_lon,
         coalesce(max(response_count) FILTER (response = 'yes'), 0) AS yes_count,
         coalesce(max(response_count) FILTER (response = 'no'), 0) AS no_count,
         sum(response_count)::BIGINT AS total_count
  FROM $current_totals
  WHERE response IN ('yes', 'no') AND group_name IS NOT NULL
  GROUP BY ALL
)
SELECT row_number() OVER (
         ORDER BY total_count DESC,
                  group_name, group_country, group_state, group_city, group_lat, group_lon
       )::INT AS rank_no,
       *
FROM totals
QUALIFY rank_no <= 10
