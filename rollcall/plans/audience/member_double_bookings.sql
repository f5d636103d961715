WITH bookings AS (
  SELECT member_id, event_id, group_id, try_cast("time" AS BIGINT) AS start_ms
  FROM $latest_answers
  WHERE response = 'yes' AND regexp_full_match("time", '[0-9]{1,13}')
)
SELECT member_id, a.event_id AS event_id_a, b.event_id AS event_id_b,
       epoch_ms(a.start_ms) AS start_a, epoch_ms(b.start_ms) AS start_b,
       (a.group_id = b.group_id) IS TRUE AS same_group
FROM bookings AS a JOIN bookings AS b USING (member_id)
WHERE a.event_id < b.event_id AND abs(a.start_ms - b.start_ms) < 7200000
