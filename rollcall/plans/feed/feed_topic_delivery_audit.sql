SELECT rsvp_id, mtime, count(line_id) AS feed_count, count(record_offset) AS topic_count,
       CASE WHEN topic_count = 0 THEN 'lost'
            WHEN topic_count < feed_count THEN 'short' ELSE 'duplicated' END AS status,
       min(line_id) AS first_line_id
FROM $flat_texts
WHERE json_type(fields, '/rsvp_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND json_type(fields, '/mtime') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND "timestamp" BETWEEN (SELECT min("timestamp") FROM topic_records)
                      AND (SELECT max("timestamp") FROM topic_records)
GROUP BY rsvp_id, mtime
HAVING feed_count > 0 AND feed_count <> topic_count
