SELECT response, count(response) AS response_count, count(*) AS archived_rows
FROM $topic_rsvps
GROUP BY ALL
