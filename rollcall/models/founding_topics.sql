-- Each group's first topics, and whether it appeared after the archive's first 28 days.
SELECT group_id, coalesce(list_distinct([topic.urlkey FOR topic IN group_topics]), []) AS topics,
       archived_at >= (SELECT min(archived_at) + INTERVAL 672 HOUR FROM rsvp_archive) AS is_new
FROM rsvp_archive
WHERE group_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY archived_at, doc_id) = 1
