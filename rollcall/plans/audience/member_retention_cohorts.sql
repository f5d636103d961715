WITH active AS (
  SELECT DISTINCT member_id,
         date_trunc('week', make_timestamp(epoch_us(archived_at)))::DATE AS week_start,
         min(week_start) OVER (PARTITION BY member_id) AS cohort_week
  FROM rsvp_archive
  WHERE response = 'yes' AND member_id IS NOT NULL
),
cohorts AS (
  SELECT cohort_week, count(DISTINCT member_id) AS cohort_members FROM active GROUP BY ALL
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since,
       count(*) AS active_members, cohort_members, count(*) / cohort_members AS retention
FROM active JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 4
