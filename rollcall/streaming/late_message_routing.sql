WITH timed AS (
  SELECT message_id, floor(epoch_us("timestamp") / 20e6) AS slot,
         CASE WHEN answered_ms IS NOT NULL
              THEN make_timestamp(least(answered_ms * 1000, epoch_us("timestamp"))) END
                AS event_time
  FROM $flat_messages
)
SELECT message_id, event_time,
       max(event_time) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 10 MINUTE AS horizon,
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN event_time < horizon THEN 'late' ELSE 'on_time' END AS route
FROM timed
