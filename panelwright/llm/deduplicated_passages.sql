WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM (SELECT doc_id, row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS is_repeat
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
),
outcomes AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN outcomes USING (row_id)
