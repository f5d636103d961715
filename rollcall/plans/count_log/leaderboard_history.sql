WITH batches AS (
  SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
  FROM (SELECT DISTINCT batch_id FROM count_log)
),
standings AS (
  SELECT batches.*,
         struct_pack(group_name, group_country, group_state, group_city,
                     group_lat, group_lon, response) AS key,
         first(response_count ORDER BY count_log.batch_id DESC, response_count DESC)
           AS response_count
  FROM batches JOIN count_log ON count_log.batch_id <= batches.batch_id
  GROUP BY ALL
),
leaders AS (
  SELECT *,
         row_number() OVER (PARTITION BY batch_id ORDER BY response_count DESC, key)::INT AS rank_no
  FROM standings
  QUALIFY rank_no <= 10
)
SELECT later.batch_id, later.rank_no, unnest(later.key), later.response_count,
       earlier.rank_no AS previous_rank_no
FROM leaders AS later
LEFT JOIN leaders AS earlier
  ON earlier.batch_id = later.previous_batch_id AND earlier.key IS NOT DISTINCT FROM later.key
