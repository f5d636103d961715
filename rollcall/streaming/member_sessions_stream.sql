WITH marked AS (
  SELECT *,
         answered_ms - lag(answered_ms) OVER (PARTITION BY member_id ORDER BY answered_ms) AS quiet
  FROM $flat_messages
  WHERE member_id IS NOT NULL AND answered_ms IS NOT NULL
),
numbered AS (
  SELECT *,
         count(*) FILTER (quiet > 1800000) OVER (PARTITION BY member_id ORDER BY answered_ms)
           AS sitting
  FROM marked
)
SELECT member_id, epoch_ms(min(answered_ms)) AS session_start,
       epoch_ms(max(answered_ms)) AS session_end, count(*) AS messages,
       count(*) FILTER (response = 'yes') AS yes_count, count(DISTINCT event_id) AS event_count
FROM numbered
GROUP BY member_id, sitting
