-- Each member's latest document about each event.
SELECT *
FROM rsvp_archive
WHERE member_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY member_id, event_id ORDER BY archived_at DESC, doc_id DESC) = 1
