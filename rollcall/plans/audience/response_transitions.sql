WITH steps AS (
  SELECT rsvp_id, group_id, lag(response) OVER in_order AS from_response, response AS to_response,
         answered_ms - lag(answered_ms) OVER in_order AS wait_ms
  FROM $flat_messages
  WHERE rsvp_id IS NOT NULL AND response IS NOT NULL AND answered_ms IS NOT NULL
  WINDOW in_order AS (PARTITION BY rsvp_id ORDER BY answered_ms, message_id)
)
SELECT group_id, from_response, to_response, count(*) AS changes,
       count(DISTINCT rsvp_id) AS rsvp_count, avg(wait_ms) / 1000 AS mean_wait_seconds
FROM steps
WHERE from_response <> to_response
GROUP BY ALL
