WITH mentions AS (
  SELECT doc_id, response, group_id, member_id, topic.urlkey, topic.topic_name
  FROM (SELECT *, unnest(group_topics) AS topic FROM rsvp_archive)
  WHERE topic.urlkey IS NOT NULL
),
names AS (
  SELECT urlkey, topic_name
  FROM mentions
  WHERE topic_name IS NOT NULL
  GROUP BY urlkey, topic_name
  QUALIFY row_number() OVER (
    PARTITION BY urlkey ORDER BY count(DISTINCT doc_id) DESC, topic_name) = 1
)
SELECT urlkey, names.topic_name, count(DISTINCT doc_id) AS documents,
       count(DISTINCT doc_id) FILTER (response = 'yes') AS yes_count,
       count(DISTINCT doc_id) FILTER (response = 'no') AS no_count,
       count(DISTINCT group_id) AS group_count, count(DISTINCT member_id) AS member_count
FROM mentions LEFT JOIN names USING (urlkey)
GROUP BY ALL
