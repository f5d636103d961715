SELECT rsvp_id, member_id, event_id, group_id, response, guests,
       epoch_ms(mtime::BIGINT) AS answered_at,
       CASE WHEN bool_and(from_topic) OVER (PARTITION BY rsvp_id) THEN 'inserted'
            WHEN from_topic THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS from_topic FROM $flat_messages
      UNION ALL BY NAME
      SELECT *, true AS from_topic FROM $topic_rsvps)
WHERE rsvp_id IS NOT NULL AND regexp_full_match(mtime, '[0-9]{1,13}')
QUALIFY row_number() OVER (
  PARTITION BY rsvp_id
  ORDER BY mtime::BIGINT DESC, "timestamp" DESC, from_topic DESC, message_id DESC,
           partition_id DESC, record_offset DESC) = 1
