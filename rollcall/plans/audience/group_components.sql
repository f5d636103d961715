WITH RECURSIVE links AS $memberships,
edges AS (
  SELECT DISTINCT a.group_id AS source, b.group_id AS target
  FROM links AS a JOIN links AS b USING (member_id)
),
reach(group_id, reached) AS (
  SELECT group_id, group_id FROM links
  UNION
  SELECT target, reached FROM reach JOIN edges ON source = group_id WHERE reached < target
),
named AS (SELECT group_id, min(reached) AS component_id FROM reach GROUP BY ALL),
sizes AS (
  SELECT component_id, count(DISTINCT group_id) AS component_groups,
         count(DISTINCT member_id) AS component_members
  FROM named JOIN links USING (group_id)
  GROUP BY ALL
)
SELECT group_id, component_id, component_groups, component_members
FROM named JOIN sizes USING (component_id)
