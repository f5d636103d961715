SELECT group_id, response, count(*) AS records,
       count(*) FILTER (rsvp_id IS NULL OR mtime IS NULL)
         + count(DISTINCT (rsvp_id, mtime)) FILTER (rsvp_id IS NOT NULL AND mtime IS NOT NULL)
         AS messages
FROM $topic_rsvps
GROUP BY ALL
