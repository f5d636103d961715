WITH answers AS $flat_messages
SELECT DISTINCT rsvp_id, epoch_ms(a.answered_ms) AS accepted_at,
       epoch_ms(b.answered_ms) AS cancelled_at, b.answered_ms - a.answered_ms AS held_ms
FROM answers AS a JOIN answers AS b USING (rsvp_id)
WHERE a.response = 'yes' AND b.response = 'no' AND held_ms BETWEEN 1 AND 86400000
