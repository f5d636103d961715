SELECT line_id, "timestamp" AS received_at,
       CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type <> 'object' THEN 'not_object'
            WHEN json_type(fields, '/response') IS DISTINCT FROM 'VARCHAR' THEN 'no_response'
            WHEN json_type(fields, '/group') IS DISTINCT FROM 'OBJECT' THEN 'no_group' END
              AS reason,
       value
FROM $json_fields
WHERE line_id IS NOT NULL AND reason IS NOT NULL
