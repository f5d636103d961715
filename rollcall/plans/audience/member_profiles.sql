WITH answers AS $latest_answers,
liked_groups AS (
  SELECT member_id, group_id, count(*) AS yeses
  FROM answers
  WHERE response = 'yes' AND group_id IS NOT NULL
  GROUP BY ALL
),
liked_topics AS (
  SELECT member_id, urlkey, count(*) AS yeses
  FROM (SELECT member_id, unnest(list_distinct([topic.urlkey FOR topic IN group_topics])) AS urlkey
        FROM answers WHERE response = 'yes')
  GROUP BY ALL
)
SELECT member_id, count(*) AS event_count, count(*) FILTER (response = 'yes') AS yes_count,
       count(DISTINCT group_id) AS group_count, max(archived_at) AS last_seen,
       (SELECT first(g.group_id ORDER BY yeses DESC, g.group_id)
        FROM liked_groups AS g WHERE g.member_id = answers.member_id) AS top_group_id,
       coalesce((SELECT list(urlkey ORDER BY yeses DESC, urlkey)[1:3]
                 FROM liked_topics AS t WHERE t.member_id = answers.member_id), []) AS top_topics
FROM answers
GROUP BY member_id
