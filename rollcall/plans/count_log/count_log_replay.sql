WITH batched AS (
  SELECT *, dense_rank() OVER (ORDER BY floor(epoch_us("timestamp") / 20e6)) - 1 AS batch_id
  FROM $topic_rsvps
)
SELECT DISTINCT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       count(response) OVER (
         PARTITION BY group_name, group_country, group_state, group_city,
                      group_lat, group_lon, response
         ORDER BY batch_id) AS response_count,
       batch_id
FROM batched
