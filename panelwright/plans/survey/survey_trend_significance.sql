WITH given AS (
    SELECT DISTINCT pool, project_id, resp_id, weight, question, brand, option_name
    FROM answer JOIN member USING (project_id, resp_id) JOIN wave USING (project_id)
    WHERE audience = 'WOMEN' AND question IN ('AWARE', 'AD_RECALL') AND brand IS NOT NULL
),
cell AS (
    SELECT pool, project_id, position, question, brand, option_name, base_n AS n, base_weight,
           count(resp_id) AS givers, sum(weight) AS weight, sum(weight) / base_weight AS p
    FROM (SELECT *, row_number() OVER (PARTITION BY pool ORDER BY dt_begin NULLS FIRST, project_id) AS position
          FROM wave)
    JOIN (SELECT DISTINCT pool, question, brand, option_name FROM given) USING (pool)
    LEFT JOIN given USING (pool, project_id, question, brand, option_name)
    LEFT JOIN (SELECT * FROM base WHERE audience = 'WOMEN') USING (project_id)
    GROUP BY pool, project_id, position, question, brand, option_name, base_n, base_weight
),
compared AS (
    SELECT b.project_id, question, brand, option_name,
           CASE WHEN b.givers < 5 THEN 'suppressed'
                WHEN a.givers = 0 THEN 'new'
                WHEN least(a.n, b.n) < 50
                  OR least(a.n * a.p, a.n * (1 - a.p), b.n * b.p, b.n * (1 - b.p)) <= 5 THEN 'not_applicable'
                ELSE 'tested' END AS status,
           (a.weight + b.weight) / (a.base_weight + b.base_weight) AS pooled,
           least(abs(a.p - b.p) / sqrt(abs(pooled * (1 - pooled)) * (1 / a.n + 1 / b.n)), 9) AS z
    FROM cell a JOIN cell b USING (pool, question, brand, option_name)
    WHERE b.position = a.position + 1
)
-- The normal density is integrated from 0 to z by the midpoint rule.
SELECT project_id, question, brand, option_name, status,
       CASE status WHEN 'new' THEN 0 WHEN 'tested' THEN round(
           200 / sqrt(2 * pi()) * z * list_avg([exp(-pow(z * (i + 0.5) / 4000, 2) / 2) FOR i IN range(4000)]), 1)
       END AS significance
FROM compared
