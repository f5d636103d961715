SELECT * FROM count_log QUALIFY batch_id = max(batch_id) OVER ()
