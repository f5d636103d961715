-- The hours whose volume has to be forecast, with the same hour a week before as baseline.
WITH documents AS (
  SELECT group_country, epoch_us(archived_at) // 3600000000 AS archived_in,
         (max(archived_in) OVER () // 24 - 6) * 24 AS first_hour
  FROM rsvp_archive
),
wanted AS (
  SELECT DISTINCT group_country, first_hour + step AS hour_no
  FROM (SELECT DISTINCT group_country, first_hour FROM documents WHERE archived_in < first_hour),
       range(168) AS steps(step)
  WHERE group_country IS NOT NULL
),
counts AS (SELECT group_country, archived_in, count(*) AS total FROM documents GROUP BY ALL)
SELECT group_country, epoch_ms(hour_no * 3600000) AS hour_start,
       coalesce(max(total) FILTER (archived_in = hour_no), 0) AS actual_documents,
       coalesce(max(total) FILTER (archived_in = hour_no - 168), 0) AS baseline
FROM wanted JOIN counts USING (group_country)
GROUP BY ALL
