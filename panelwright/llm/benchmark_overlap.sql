WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY first_word ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ten
    FROM (
        SELECT is_item, id, row_id, len(words) AS size, unnest(words) AS word,
               unnest(range(1, len(words) + 1)) AS first_word
        FROM split
    )
),
runs AS (
    SELECT is_item, id, row_id, width, first_word, array_to_string(ten[:width], ' ') AS passage
    FROM ahead, widths
    WHERE len(ten) >= width AND (NOT is_item OR width = least(size, 10))
),
hit AS (
    SELECT d.row_id, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.width)) AS word
    FROM runs d JOIN runs i ON i.is_item AND NOT d.is_item AND d.passage = i.passage
),
found AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (row_id)
WHERE NOT is_item
