-- Every pair of located venues, in both orders, with the distance between them.
WITH latest AS (
  SELECT *
  FROM rsvp_archive
  WHERE venue_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY archived_at DESC, doc_id DESC) = 1
),
venues AS (
  SELECT venue_id, replace(lower(venue_name), ' ', '') AS name,
         radians(try_cast(lat AS DOUBLE)) AS y, radians(try_cast(lon AS DOUBLE)) AS x
  FROM latest
  WHERE regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')
    AND abs(try_cast(lat AS DOUBLE)) <= 90 AND abs(try_cast(lon AS DOUBLE)) <= 180
    AND (try_cast(lat AS DOUBLE) <> 0 OR try_cast(lon AS DOUBLE) <> 0)
)
SELECT a.venue_id AS venue_id_a, b.venue_id AS venue_id_b, a.name AS name_a, b.name AS name_b,
       2 * 6371000 * asin(least(1, sqrt(
         sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2))) AS distance_m
FROM venues AS a, venues AS b
