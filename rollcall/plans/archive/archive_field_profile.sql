WITH texts AS (
  SELECT date_trunc('month', make_timestamp(epoch_us(archived_at)))::DATE AS month_start,
         * EXCLUDE (doc_id, group_topics, batch_id, archived_at)
  FROM rsvp_archive
),
cells AS (
  SELECT *, count(value) OVER (PARTITION BY month_start, column_name, value) AS frequency
  FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
)
SELECT month_start, column_name, count(*) AS documents, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells
GROUP BY ALL
