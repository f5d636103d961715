-- Each key's newest row of the count log.
SELECT *
FROM count_log
QUALIFY row_number() OVER (
  PARTITION BY group_name, group_country, group_state, group_city, group_lat, group_lon, response
  ORDER BY batch_id DESC, response_count DESC) = 1
