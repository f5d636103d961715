WITH RECURSIVE links AS (
  SELECT DISTINCT group_id,
         to_json([group_name, group_country, group_state, group_city,
                  group_lat, group_lon])::VARCHAR AS label
  FROM rsvp_archive
  WHERE group_id IS NOT NULL AND group_name IS NOT NULL
),
reach(group_id, reached) AS (
  SELECT group_id, group_id FROM links
  UNION
  SELECT reach.group_id, b.group_id
  FROM reach JOIN links AS a ON a.group_id = reached JOIN links AS b USING (label)
),
families AS (
  SELECT group_id, label, min(reached) AS family_id
  FROM links JOIN reach USING (group_id) GROUP BY ALL
),
totals AS (
  SELECT family_id,
         sum(response_count) FILTER (response = 'yes') AS yes_count,
         sum(response_count) FILTER (response = 'no') AS no_count
  FROM (SELECT DISTINCT family_id, label FROM families)
  JOIN $current_totals
    ON label = to_json([group_name, group_country, group_state, group_city,
                        group_lat, group_lon])::VARCHAR
  GROUP BY ALL
)
SELECT family_id, count(DISTINCT group_id) AS id_count, count(DISTINCT label) AS label_count,
       coalesce(max(yes_count), 0)::BIGINT AS yes_count,
       coalesce(max(no_count), 0)::BIGINT AS no_count
FROM families LEFT JOIN totals USING (family_id)
GROUP BY ALL
