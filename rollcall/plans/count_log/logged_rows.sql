SELECT * FROM count_log
