WITH hourly AS (
  SELECT group_id, answered_ms // 3600000 AS hour_no, count(*) AS messages
  FROM $flat_messages
  WHERE group_id IS NOT NULL AND answered_ms IS NOT NULL
  GROUP BY ALL
)
SELECT group_id, epoch_ms(hour_no * 3600000) AS hour_start, messages,
       coalesce(sum(messages) OVER (
         PARTITION BY group_id ORDER BY hour_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
       ), 0)::BIGINT AS previous_messages
FROM hourly
QUALIFY messages >= 10 AND messages > 5 * previous_messages / 24
