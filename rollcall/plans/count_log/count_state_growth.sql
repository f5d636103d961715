WITH touched AS (
  SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(archived_at)))::DATE AS touched_in,
         [group_name, group_country, group_state, group_city, group_lat, group_lon, response] AS key
  FROM rsvp_archive
),
held AS (
  SELECT week_start, key, min(touched_in) AS first_week, max(touched_in) AS last_week
  FROM (SELECT DISTINCT touched_in AS week_start FROM touched)
  JOIN touched ON touched_in <= week_start
  GROUP BY ALL
)
SELECT week_start, count(*) FILTER (last_week = week_start) AS active_keys,
       count(*) FILTER (first_week = week_start) AS new_keys, count(*) AS held_keys,
       coalesce(sum(strlen(array_to_string(key, ''))), 0)::BIGINT AS held_bytes
FROM held
GROUP BY ALL
