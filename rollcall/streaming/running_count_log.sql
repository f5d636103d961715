WITH halves AS (
  SELECT *, epoch_us("timestamp") AS instant,
         (2 * instant > min(instant) OVER () + max(instant) OVER ())::BIGINT AS batch_id
  FROM $topic_rsvps
)
SELECT DISTINCT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       count(response) OVER (
         PARTITION BY group_name, group_country, group_state, group_city,
                      group_lat, group_lon, response
         ORDER BY batch_id) AS response_count,
       batch_id
FROM halves
