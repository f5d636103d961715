-- The detail archive of the topic, without the batch numbers.
SELECT * EXCLUDE (partition_id, record_offset) FROM $flat_records
