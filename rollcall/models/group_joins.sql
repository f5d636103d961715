-- Who joined which group, and whether only in the held-out weeks.
SELECT member_id, group_id, bool_and(is_held_out) AS is_held_out
FROM $split_archive
WHERE response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY ALL
