WITH given AS (
    SELECT DISTINCT pool, project_id, resp_id, weight, question, brand, option_name
    FROM answer JOIN survey_weight USING (project_id, resp_id) JOIN wave USING (project_id)
    WHERE question IN ('TOP_OF_MIND', 'AWARE', 'CONSIDER', 'BOUGHT') AND brand IS NOT NULL
),
shown AS (
    SELECT project_id, question, brand, option_name, count(*) AS sample_n, sum(weight) AS weight
    FROM given GROUP BY ALL HAVING count(*) >= 5
)
SELECT project_id, question, brand, option_name, pool AS category, dt_begin AS wave_begin, sample_n,
       round(weight + 1e-10, 1) AS universe, round(100 * weight / base_weight + 1e-10, 1) AS col_per,
       sample_n IS NULL AS suppressed
FROM wave
JOIN (SELECT DISTINCT pool, question, brand, option_name FROM given) USING (pool)
LEFT JOIN shown USING (project_id, question, brand, option_name)
LEFT JOIN (SELECT * FROM base WHERE audience = 'ALL') USING (project_id)
