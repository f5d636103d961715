-- Every pair of groups that share a member.
WITH links AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS members FROM $memberships)
SELECT a.group_id AS group_id_a, b.group_id AS group_id_b, a.members AS members_a,
       b.members AS members_b, count(*) AS shared_members
FROM links AS a JOIN links AS b USING (member_id)
WHERE a.group_id < b.group_id
GROUP BY ALL
