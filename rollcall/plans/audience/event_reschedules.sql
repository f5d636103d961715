WITH standing AS (
  SELECT event_id, member_id, response, epoch_ms("time"::BIGINT) AS named_start,
         first(named_start) OVER by_event AS first_start,
         last(named_start) OVER by_event AS current_start
  FROM $flat_messages
  WHERE event_id IS NOT NULL AND answered_ms IS NOT NULL
    AND regexp_full_match("time", '[0-9]{1,13}')
  WINDOW by_event AS (
    PARTITION BY event_id ORDER BY answered_ms, message_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
  QUALIFY row_number() OVER (
    PARTITION BY event_id, member_id ORDER BY answered_ms DESC, message_id DESC) = 1
)
SELECT event_id, first_start, current_start,
       count(member_id) FILTER (response = 'yes') AS going,
       count(member_id) FILTER (response = 'yes' AND named_start <> current_start) AS unconfirmed
FROM standing
WHERE first_start <> current_start
GROUP BY ALL
