SELECT *,
       CASE WHEN response = 'yes' THEN response_count ELSE 0 END AS yes_response_count,
       CASE WHEN response = 'no' THEN response_count ELSE 0 END AS no_response_count
FROM count_log
