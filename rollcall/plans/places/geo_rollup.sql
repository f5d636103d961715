WITH tidied AS (
  SELECT lower(nullif(trim(group_country, ' '), '')) AS group_country,
         nullif(trim(group_state, ' '), '') AS group_state,
         nullif(trim(group_city, ' '), '') AS group_city, group_id, response
  FROM rsvp_archive
)
SELECT CASE grouping(group_country, group_state, group_city)
         WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world' END AS geo_level,
       group_country, group_state, group_city, count(*) AS documents,
       count(*) FILTER (response = 'yes') AS yes_count,
       count(*) FILTER (response = 'no') AS no_count,
       count(DISTINCT group_id) AS group_count,
       yes_count / nullif(yes_count + no_count, 0) AS yes_share
FROM tidied
GROUP BY ROLLUP (group_country, group_state, group_city)
