WITH mentions AS (
  SELECT answered_ms, unnest(list_distinct([topic.urlkey FOR topic IN group_topics])) AS urlkey
  FROM $flat_messages
  WHERE response = 'yes' AND answered_ms IS NOT NULL
),
counts AS (
  SELECT epoch_ms((answered_ms // 21600000 - back) * 21600000) AS window_start, urlkey,
         count(*) AS yes_count
  FROM mentions, range(4) AS steps(back)
  GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY yes_count DESC, urlkey)::INT
         AS rank_no,
       urlkey, yes_count
FROM counts
QUALIFY rank_no <= 10
