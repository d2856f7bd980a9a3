WITH given AS (
    SELECT project_id, resp_id, question, option_name FROM answer
    WHERE question IN ('USE_FREQ', 'CHOICE_FACTOR', 'AD_SEEN_WHERE')
    UNION
    SELECT project_id, resp_id, 'TOTAL', NULL FROM survey_weight
),
cell AS (
    SELECT pool AS category, question, option_name, count(*) AS n, sum(weight) / max(waves) AS mean_weight,
           sum(weight) / max(base_weight) AS part, count(*) < 5 AND question <> 'TOTAL' AS suppressed
    FROM given JOIN pooled_member USING (project_id, resp_id)
    WHERE audience = 'M25_44'
    GROUP BY pool, question, option_name
)
SELECT category, question, option_name, if(suppressed, NULL, n) AS sample_n,
       if(suppressed, NULL, round(mean_weight + 1e-10, 1)) AS universe,
       if(suppressed, NULL, round(100 * part + 1e-10, 1)) AS col_per, suppressed
FROM cell
