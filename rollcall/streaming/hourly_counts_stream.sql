SELECT epoch_ms(answered_ms // 3600000 * 3600000) AS hour_start, group_country,
       count(*) AS messages,
       count(*) FILTER (response = 'yes') AS yes_count,
       count(*) FILTER (response = 'no') AS no_count,
       count(*) FILTER (epoch_us("timestamp") >= (answered_ms // 3600000 + 1) * 3600000000)
         AS late_messages
FROM $flat_messages
WHERE answered_ms IS NOT NULL
GROUP BY 1, 2
