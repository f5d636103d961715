WITH judged AS (
  SELECT group_id, response,
         CASE WHEN member_id IS NULL OR event_id IS NULL THEN 'unattributed'
              WHEN count(*) FILTER (response = 'yes') OVER latest_first > 1 THEN 'repeated'
              WHEN row_number() OVER latest_first = 1 THEN 'standing'
              ELSE 'withdrawn' END AS fate
  FROM rsvp_archive
  WHERE group_id IS NOT NULL
  WINDOW latest_first AS (
    PARTITION BY group_id, member_id, event_id ORDER BY archived_at DESC, doc_id DESC)
)
SELECT group_id, count(*) AS yes_messages,
       count(*) FILTER (fate = 'standing') AS standing,
       count(*) FILTER (fate = 'withdrawn') AS withdrawn,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'unattributed') AS unattributed,
       yes_messages / nullif(standing, 0) AS inflation
FROM judged
WHERE response = 'yes'
GROUP BY group_id
