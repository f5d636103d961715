WITH neighbours AS (
  SELECT *, coalesce(octet_length(value), 0) AS size,
         lag("timestamp") OVER (PARTITION BY partition_id ORDER BY record_offset) AS time_before
  FROM topic_records
)
SELECT partition_id, count(*) AS records, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets,
       sum(size)::BIGINT AS payload_bytes, count(*) FILTER (size = 0) AS empty_payloads,
       count(*) FILTER ("timestamp" < time_before) AS time_reversals,
       count(*) / (SELECT count(*) FROM topic_records) AS record_share
FROM neighbours
GROUP BY partition_id
