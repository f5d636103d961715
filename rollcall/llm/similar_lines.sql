WITH lines AS (
    SELECT
        doc_id,
        generate_subscripts(parts, 1)::INTEGER - 1 AS line,
        unnest(parts) AS content
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
word_sets AS (
    SELECT
        *,
        row_number() OVER (ORDER BY doc_id, line) AS position,
        list_distinct(regexp_extract_all(
            translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        )) AS words
    FROM lines
),
uses AS (
    SELECT position, len(words) AS size, unnest(words) AS word FROM word_sets
),
matches AS (
    SELECT later.position
    FROM uses AS later
    JOIN uses AS earlier ON earlier.word = later.word AND earlier.position < later.position
    WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.position, later.size, earlier.position, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
),
judged AS (
    SELECT doc_id, line, content, position IN (SELECT position FROM matches) AS removed
    FROM word_sets
)
SELECT
    doc_id,
    count(line)::INTEGER AS n_lines,
    (count(line) FILTER (removed))::INTEGER AS n_removed,
    coalesce(list(line ORDER BY line) FILTER (removed), []) AS removed_lines,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT removed), '')
    END AS text
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
