-- The events whose turnout has to be forecast, with the median of past events as baseline.
WITH events AS (
  SELECT event_id, cutoff,
         min(CASE WHEN regexp_full_match("time", '[0-9]{1,13}') THEN "time"::BIGINT END)
           AS start_ms,
         count(DISTINCT member_id) FILTER (response = 'yes') AS actual_yes
  FROM $split_archive
  WHERE event_id IS NOT NULL
  GROUP BY ALL
)
SELECT event_id, epoch_ms(start_ms) AS event_start, actual_yes,
       (SELECT median(actual_yes) FROM events WHERE start_ms * 1000 < cutoff) AS baseline
FROM events
WHERE start_ms * 1000 >= cutoff AND start_ms * 1000 < cutoff + 21 * 86400000000
