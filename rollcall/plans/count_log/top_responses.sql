SELECT row_number() OVER (
         ORDER BY response_count DESC,
                  group_name, group_country, group_state, group_city, group_lat, group_lon, response
       )::INT AS rank_no,
       *
FROM $newest_batch_rows
QUALIFY rank_no <= 10
