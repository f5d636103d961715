SELECT max(batch_id) AS max_batch_id FROM count_log
