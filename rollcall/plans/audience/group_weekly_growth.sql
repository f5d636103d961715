WITH dated AS (
  SELECT *, date_trunc('week', make_timestamp(epoch_us(archived_at)))::DATE AS archived_in
  FROM rsvp_archive
),
calendar AS (
  SELECT group_id,
         unnest(generate_series(min(archived_in), (SELECT max(archived_in) FROM dated),
                                INTERVAL 7 DAY))::DATE AS week_start
  FROM dated
  WHERE group_id IS NOT NULL
  GROUP BY group_id
),
weekly AS (
  SELECT calendar.group_id, week_start, count(*) FILTER (archived_in = week_start) AS yes_count,
         count(DISTINCT member_id) AS total_members
  FROM calendar
  LEFT JOIN dated
    ON dated.group_id = calendar.group_id AND archived_in <= week_start AND response = 'yes'
  GROUP BY ALL
)
SELECT group_id, week_start, yes_count, yes_count - lag(yes_count) OVER by_week AS yes_change,
       total_members - lag(total_members, 1, 0) OVER by_week AS new_members, total_members
FROM weekly
WINDOW by_week AS (PARTITION BY group_id ORDER BY week_start)
