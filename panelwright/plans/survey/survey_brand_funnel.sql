WITH given AS (
    SELECT DISTINCT project_id, resp_id, question, brand, option_name
    FROM answer JOIN project USING (project_id)
    WHERE kind = 'project' AND brand IS NOT NULL
      AND question IN ('TOP_OF_MIND', 'AWARE', 'AD_RECALL', 'CONSIDER', 'BOUGHT')
),
cell AS (
    SELECT project_id, question, brand, option_name, audience, count(*) AS n, max(base_weight) AS base_weight,
           CASE WHEN count(*) >= 5 THEN sum(weight) END AS weight
    FROM given JOIN member USING (project_id, resp_id) JOIN base USING (project_id, audience)
    WHERE audience IN ('ALL', 'F25_50', 'F30_60')
    GROUP BY ALL
)
SELECT project_id, question, brand, option_name, c.audience, CASE WHEN c.n >= 5 THEN c.n END AS sample_n,
       round(c.weight + 1e-10, 1) AS universe, round(100 * c.weight / c.base_weight + 1e-10, 1) AS col_per,
       round(100 * c.weight / e.weight + 1e-10, 1) AS row_per,
       round(100 * c.weight * e.base_weight / c.base_weight / e.weight + 1e-10) AS affinity,
       c.n < 5 AS suppressed
FROM cell c JOIN cell e USING (project_id, question, brand, option_name)
WHERE e.audience = 'ALL'
