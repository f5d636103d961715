SELECT floor(lat::DECIMAL(36, 30) * 10)::INT AS cell_lat,
       floor(lon::DECIMAL(36, 30) * 10)::INT AS cell_lon,
       count(*) AS yes_count, count(DISTINCT venue_id) AS venue_count,
       count(DISTINCT event_id) AS event_count,
       avg(lat::DOUBLE) AS mean_lat, avg(lon::DOUBLE) AS mean_lon
FROM rsvp_archive
WHERE response = 'yes'
  AND regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')
  AND abs(try_cast(lat AS DOUBLE)) <= 90 AND abs(try_cast(lon AS DOUBLE)) <= 180
  AND (try_cast(lat AS DOUBLE) <> 0 OR try_cast(lon AS DOUBLE) <> 0)
GROUP BY ALL
