SELECT line_id, value AS payload, json_type,
       CASE WHEN json_type(fields, '/response') = 'VARCHAR' THEN fields ->> '/response' END
         AS response
FROM $json_fields
WHERE line_id IS NOT NULL AND doc IS NOT NULL
