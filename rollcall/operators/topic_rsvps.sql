-- One flat row per topic record.
SELECT * FROM $flat_texts WHERE line_id IS NULL
