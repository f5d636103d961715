-- The stored messages, once each, with their leaves as columns and mtime as a number.
SELECT DISTINCT message_id, "timestamp", rsvp_id, mtime, response, guests, visibility,
       venue.*, member.*, event.*, rsvp_group.*,
       CASE WHEN regexp_full_match(mtime, '[0-9]{1,13}') THEN mtime::BIGINT END AS answered_ms
FROM rsvp_messages
