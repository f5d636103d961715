-- Topic payloads as text, null unless they are UTF-8.
SELECT try(decode(value)) AS value, "timestamp", partition_id, record_offset
FROM topic_records
