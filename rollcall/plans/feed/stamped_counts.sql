SELECT *, 0::BIGINT AS batch_id FROM $topic_counts
