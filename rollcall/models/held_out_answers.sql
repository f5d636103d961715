-- The first answers that the response model has to predict.
SELECT member_id, event_id, first(response ORDER BY archived_at, doc_id) = 'yes' AS said_yes
FROM $split_archive
WHERE member_id IS NOT NULL AND event_id IS NOT NULL AND response IN ('yes', 'no')
GROUP BY ALL
HAVING bool_and(is_held_out)
