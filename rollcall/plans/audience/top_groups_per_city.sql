WITH audiences AS (SELECT group_id, count(*) AS members FROM $memberships GROUP BY ALL)
SELECT group_country, group_state, group_city,
       row_number() OVER (
         PARTITION BY group_country, group_state, group_city
         ORDER BY coalesce(members, 0) DESC, group_id)::INT AS rank_no,
       group_id, group_name, coalesce(members, 0) AS yes_members
FROM $latest_groups LEFT JOIN audiences USING (group_id)
QUALIFY rank_no <= 10
