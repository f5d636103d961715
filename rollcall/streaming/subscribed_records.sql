SELECT partition_id, record_offset, octet_length(value) AS payload_bytes FROM topic_records
