-- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
WITH nearby AS (
  SELECT *, string_split(name_a, '') AS letters_a, string_split(name_b, '') AS letters_b,
         list_sort(list_distinct(letters_a || letters_b)) AS alphabet
  FROM $venue_distances
  WHERE venue_id_a < venue_id_b AND distance_m <= 100 AND name_a <> '' AND name_b <> ''
)
SELECT venue_id_a, venue_id_b, distance_m,
       levenshtein(
         array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
         array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       )::INT AS name_edits
FROM nearby
WHERE name_edits <= 2
