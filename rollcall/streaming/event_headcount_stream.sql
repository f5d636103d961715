WITH standing AS (
  SELECT *, CASE WHEN regexp_full_match(guests, '[0-9]{1,3}') THEN guests::INT END AS brings
  FROM $flat_messages
  WHERE event_id IS NOT NULL AND member_id IS NOT NULL AND answered_ms IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY event_id, member_id ORDER BY answered_ms DESC, message_id DESC) = 1
)
SELECT event_id,
       count(*) FILTER (response = 'yes') AS going,
       count(*) FILTER (response = 'no') AS declined,
       count(*) - going - declined AS undecided,
       coalesce(sum(brings) FILTER (response = 'yes'), 0)::BIGINT AS guest_count,
       going + guest_count AS headcount
FROM standing
GROUP BY event_id
