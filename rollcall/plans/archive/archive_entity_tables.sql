WITH mentions(entity, entity_id, name, detail, archived_at, doc_id) AS (
  SELECT 'group', group_id, group_name, group_city, archived_at, doc_id FROM rsvp_archive
  UNION ALL SELECT 'event', event_id, event_name, group_id, archived_at, doc_id FROM rsvp_archive
  UNION ALL SELECT 'venue', venue_id, venue_name, group_city, archived_at, doc_id FROM rsvp_archive
  UNION ALL SELECT 'member', member_id, member_name, photo, archived_at, doc_id FROM rsvp_archive
)
SELECT entity, entity_id,
       last(name ORDER BY archived_at, doc_id) FILTER (name IS NOT NULL) AS entity_name,
       last(detail ORDER BY archived_at, doc_id) FILTER (detail IS NOT NULL) AS detail,
       count(*) AS documents, min(archived_at) AS first_seen, max(archived_at) AS last_seen
FROM mentions
WHERE entity_id IS NOT NULL
GROUP BY ALL
