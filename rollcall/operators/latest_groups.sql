-- Each group's latest document, with its distinct urlkeys.
SELECT *, list_distinct([topic.urlkey FOR topic IN group_topics]) AS topics
FROM rsvp_archive
WHERE group_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY archived_at DESC, doc_id DESC) = 1
