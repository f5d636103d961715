-- The same texts with the leaves of the message schema as columns.
SELECT line_id, partition_id, record_offset, "timestamp", doc, fields,
       fields ->> '/group/group_name' AS group_name,
       fields ->> '/group/group_country' AS group_country,
       fields ->> '/group/group_state' AS group_state,
       fields ->> '/group/group_city' AS group_city,
       fields ->> '/group/group_lat' AS group_lat,
       fields ->> '/group/group_lon' AS group_lon,
       fields ->> '/group/group_id' AS group_id,
       fields ->> '/group/group_urlname' AS group_urlname,
       fields ->> '/member/member_id' AS member_id,
       fields ->> '/member/member_name' AS member_name,
       fields ->> '/member/photo' AS photo,
       fields ->> '/venue/venue_id' AS venue_id,
       fields ->> '/venue/venue_name' AS venue_name,
       fields ->> '/venue/lat' AS lat,
       fields ->> '/venue/lon' AS lon,
       fields ->> '/event/event_id' AS event_id,
       fields ->> '/event/event_name' AS event_name,
       fields ->> '/event/time' AS "time",
       fields ->> '/event/event_url' AS event_url,
       fields ->> '/response' AS response,
       fields ->> '/guests' AS guests,
       fields ->> '/visibility' AS visibility,
       fields ->> '/rsvp_id' AS rsvp_id,
       fields ->> '/mtime' AS mtime,
       CASE WHEN json_type(fields, '/group/group_topics') = 'ARRAY'
            THEN from_json(fields -> '/group/group_topics',
                           '[{"urlkey": "VARCHAR", "topic_name": "VARCHAR"}]') END AS group_topics
FROM $json_fields
