WITH given AS (
    SELECT DISTINCT project_id, resp_id, question, unnest([brand, 'ANY_BRAND']) AS brand
    FROM answer
    WHERE question IN ('AWARE', 'CONSIDER', 'BOUGHT') AND answer.brand IS NOT NULL
)
SELECT pool AS category, question, brand, count(*) AS sample_n,
       round(sum(weight) / max(waves) + 1e-10, 1) AS universe,
       round(100 * sum(weight) / max(base_weight) + 1e-10, 1) AS reach_per
FROM given JOIN pooled_member USING (project_id, resp_id)
WHERE audience = 'F25_50'
GROUP BY ALL
