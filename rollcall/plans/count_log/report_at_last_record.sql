SELECT *,
       (SELECT strftime(make_timestamp(epoch_us(max("timestamp"))), '%Y-%m-%d %H:%M:%S')
        FROM topic_records) AS refreshed_at
FROM $top_responses
