SELECT line_id, 'rsvps' AS topic, NULL::VARCHAR AS key, "timestamp", value AS payload
FROM $json_texts
WHERE line_id IS NOT NULL AND doc IS NOT NULL
