WITH RECURSIVE links AS (
  SELECT DISTINCT member_id, event_id
  FROM rsvp_archive
  WHERE response = 'yes' AND member_id IS NOT NULL AND event_id IS NOT NULL
),
peeling(member_id, event_id, settled) AS (
  SELECT *, false FROM links
  UNION ALL
  SELECT member_id, event_id, bool_and(strong) OVER ()
  FROM (SELECT *, count(*) OVER (PARTITION BY member_id) >= 3
                  AND count(*) OVER (PARTITION BY event_id) >= 3 AS strong
        FROM peeling WHERE NOT settled)
  QUALIFY strong
)
SELECT member_id, count(DISTINCT event_id) AS event_count, bool_or(settled) AS in_core,
       count(*) FILTER (settled) AS core_events
FROM peeling
GROUP BY ALL
