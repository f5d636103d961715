WITH listed AS (SELECT group_id, unnest(topics) AS topic FROM $latest_groups),
held AS (
  SELECT *, (SELECT count(DISTINCT group_id) FROM listed) AS total,
         count(*) OVER (PARTITION BY topic) AS holders
  FROM listed
),
bundles AS (
  SELECT a.topic AS topic_1, b.topic AS topic_2, NULL::VARCHAR AS topic_3, a.total,
         a.holders / a.total * b.holders AS expected
  FROM held AS a JOIN held AS b USING (group_id)
  WHERE a.topic < b.topic
  UNION ALL
  SELECT a.topic, b.topic, c.topic, a.total, a.holders / a.total * b.holders / a.total * c.holders
  FROM held AS a JOIN held AS b USING (group_id) JOIN held AS c USING (group_id)
  WHERE a.topic < b.topic AND b.topic < c.topic
)
SELECT topic_1, topic_2, topic_3, count(*) AS group_count, count(*) / max(expected) AS lift
FROM bundles
GROUP BY ALL
HAVING count(*) >= 3 AND count(*) >= max(total) / 500
