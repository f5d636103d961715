SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       count(response) AS response_count, 0::BIGINT AS batch_id
FROM rsvp_archive
GROUP BY ALL
