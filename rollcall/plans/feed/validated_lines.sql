SELECT line_id, doc IS NOT NULL AS accepted, json_type FROM $json_fields WHERE line_id IS NOT NULL
