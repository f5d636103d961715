-- The members whom the churn model has to judge, and what they did.
SELECT member_id, max(archived_at) FILTER (NOT is_held_out) AS last_seen,
       NOT bool_or(is_held_out) AS churned
FROM $split_archive
WHERE member_id IS NOT NULL
GROUP BY ALL
HAVING last_seen IS NOT NULL
