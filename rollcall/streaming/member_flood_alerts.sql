WITH loads AS (
  SELECT member_id, answered_ms,
         count(*) OVER (PARTITION BY member_id ORDER BY answered_ms RANGE 600000 PRECEDING)
           AS recent
  FROM $flat_messages
  WHERE member_id IS NOT NULL AND answered_ms IS NOT NULL
)
SELECT member_id, epoch_ms(min(answered_ms)) AS first_alert_at,
       epoch_ms(max(answered_ms)) AS last_alert_at, max(recent) AS peak_load
FROM loads
WHERE recent >= 10
GROUP BY ALL
