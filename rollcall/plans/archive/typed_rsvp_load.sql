WITH checked AS (
  SELECT *,
         CASE WHEN lower(trim(response, ' ')) IN ('yes', 'no', 'waitlist')
              THEN lower(trim(response, ' ')) END AS cleaned,
         regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?')
           AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?')
           AND abs(try_cast(lat AS DOUBLE)) <= 90 AND abs(try_cast(lon AS DOUBLE)) <= 180
           AND (try_cast(lat AS DOUBLE) <> 0 OR try_cast(lon AS DOUBLE) <> 0) AS placed
  FROM $flat_messages
)
SELECT message_id,
       CASE WHEN (rsvp_id <> '' AND member_id <> '' AND event_id <> '' AND group_id <> '')
         IS NOT TRUE
            THEN 'missing_id'
            WHEN cleaned IS NULL THEN 'bad_response'
            WHEN answered_ms IS NULL THEN 'bad_mtime' END AS reason,
       cleaned AS response, epoch_ms(answered_ms) AS answered_at,
       CASE WHEN regexp_full_match("time", '[0-9]{1,13}') THEN epoch_ms("time"::BIGINT) END
         AS event_start,
       CASE WHEN regexp_full_match(guests, '[0-9]{1,3}') THEN guests::INT END AS guests,
       CASE WHEN placed THEN lat::DOUBLE END AS lat, CASE WHEN placed THEN lon::DOUBLE END AS lon
FROM checked
