WITH RECURSIVE nearby AS (
  SELECT venue_id_a AS venue_id, venue_id_b AS other,
         count(*) OVER (PARTITION BY venue_id_a) AS neighbours
  FROM $venue_distances
  WHERE distance_m <= 300
),
reach(core, reached) AS (
  SELECT venue_id, venue_id FROM nearby WHERE neighbours >= 4
  UNION
  SELECT venue_id, reached
  FROM reach JOIN nearby ON other = core
  WHERE neighbours >= 4 AND reached < venue_id
),
hotspots AS (SELECT core, min(reached) AS hotspot FROM reach GROUP BY ALL)
SELECT venue_id, neighbours,
       CASE WHEN neighbours >= 4 THEN 'core' WHEN count(hotspot) > 0 THEN 'edge' ELSE 'lone' END
         AS kind,
       min(hotspot) AS hotspot_id
FROM nearby LEFT JOIN hotspots ON other = core
GROUP BY venue_id, neighbours
