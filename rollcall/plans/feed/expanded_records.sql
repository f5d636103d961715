SELECT CASE WHEN json_type(fields, '/venue') = 'OBJECT'
            THEN struct_pack(venue_name, lon, lat, venue_id) END AS venue,
       visibility, response, guests,
       CASE WHEN json_type(fields, '/member') = 'OBJECT'
            THEN struct_pack(member_id, photo, member_name) END AS member,
       rsvp_id, mtime,
       CASE WHEN json_type(fields, '/event') = 'OBJECT'
            THEN struct_pack(event_name, event_id, "time", event_url) END AS event,
       CASE WHEN json_type(fields, '/group') = 'OBJECT'
            THEN struct_pack(group_topics, group_city, group_country, group_id, group_name,
                             group_lon, group_urlname, group_state, group_lat) END AS "group",
       "timestamp", partition_id, record_offset
FROM $topic_rsvps
