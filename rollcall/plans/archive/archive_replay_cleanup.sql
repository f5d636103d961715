WITH sets AS (
  SELECT *, to_json((batch_id,
       group_name, group_country, group_state, group_city, group_lat, group_lon, group_id,
       group_topics, member_name, response, guests, venue_name, lon, lat, venue_id, visibility,
       member_id, photo, event_name, event_id, "time", event_url))::VARCHAR AS content,
       archived_at > min(archived_at) OVER (PARTITION BY content) AS removed
  FROM rsvp_archive
)
SELECT doc_id, batch_id, archived_at, group_id, member_id, event_id, response,
       count(*) FILTER (removed) OVER (PARTITION BY content) AS copies_removed
FROM sets
QUALIFY NOT removed
