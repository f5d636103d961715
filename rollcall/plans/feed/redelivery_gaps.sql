WITH later AS (
  SELECT message_id, epoch_us("timestamp") - epoch_us(first("timestamp") OVER same) AS gap
  FROM $flat_messages
  WHERE rsvp_id IS NOT NULL AND mtime IS NOT NULL
  WINDOW same AS (PARTITION BY rsvp_id, mtime, response ORDER BY "timestamp", message_id)
  QUALIFY row_number() OVER same > 1
),
bounded AS (
  SELECT min(1::BIGINT << doublings) AS within_seconds
  FROM later JOIN range(40) AS steps(doublings) ON gap <= (1::BIGINT << doublings) * 1000000
  GROUP BY message_id
)
SELECT within_seconds, count(*) AS redeliveries,
       sum(count(*)) OVER (ORDER BY within_seconds) / sum(count(*)) OVER () AS share_caught
FROM bounded
GROUP BY within_seconds
