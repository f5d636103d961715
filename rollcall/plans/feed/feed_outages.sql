WITH gaps AS (
  SELECT lag("timestamp") OVER (ORDER BY "timestamp") AS silent_from, "timestamp" AS silent_until
  FROM rsvp_messages
  QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 300000000
)
SELECT silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       count(DISTINCT message_id) AS backlog_messages
FROM gaps
JOIN rsvp_messages
  ON "timestamp" >= silent_until AND "timestamp" < silent_until + INTERVAL 20 SECOND
GROUP BY ALL
