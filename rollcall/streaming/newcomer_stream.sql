WITH arrivals AS (
  SELECT group_id, member_id, make_timestamp(epoch_us(min("timestamp"))) AS first_yes_at,
         count(*) AS yes_count
  FROM $topic_rsvps
  WHERE response = 'yes' AND group_id IS NOT NULL AND member_id IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       CASE WHEN EXISTS (FROM rsvp_archive WHERE member_id = a.member_id AND group_id = a.group_id)
            THEN 'returning'
            WHEN EXISTS (FROM rsvp_archive WHERE member_id = a.member_id) THEN 'known_elsewhere'
            ELSE 'new' END AS kind
FROM arrivals AS a
