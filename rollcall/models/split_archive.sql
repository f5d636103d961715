-- The archive with the start of its last 28 days, in microseconds, and which side each row is on.
SELECT *, max(epoch_us(archived_at)) OVER () - 28 * 86400000000 AS cutoff,
       epoch_us(archived_at) >= cutoff AS is_held_out
FROM rsvp_archive
