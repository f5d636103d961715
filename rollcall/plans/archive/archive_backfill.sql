SELECT message_id, make_timestamp(epoch_us("timestamp"))::DATE AS arrival_date,
       group_name, group_country, group_state, group_city, group_lat, group_lon, group_id,
       group_topics, member_name, response, guests, venue_name, lon, lat, venue_id, visibility,
       member_id, photo, event_name, event_id, "time", event_url
FROM $flat_messages
