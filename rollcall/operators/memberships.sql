-- Who ever said yes to which group.
SELECT DISTINCT member_id, group_id
FROM rsvp_archive
WHERE response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL
