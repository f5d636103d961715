WITH backlog AS (
  SELECT partition_id, max(record_offset) AS skip_through
  FROM topic_records
  WHERE "timestamp" < (SELECT min("timestamp") + INTERVAL 1 HOUR FROM topic_records)
  GROUP BY ALL
)
SELECT partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS records,
       count(*) FILTER (response = 'yes') AS yes_count,
       count(*) FILTER (response = 'no') AS no_count
FROM $topic_rsvps LEFT JOIN backlog USING (partition_id)
WHERE skip_through IS NULL OR record_offset > skip_through
GROUP BY ALL
