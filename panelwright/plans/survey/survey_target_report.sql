WITH given AS (
    SELECT project_id, resp_id, question, NULL AS category, option_name FROM answer WHERE question = 'FOOD_ORDER'
    UNION
    SELECT project_id, resp_id, question, category, option_name FROM answer
    WHERE question = 'TOUCH_VENUE' AND category IS NOT NULL
    UNION
    SELECT project_id, resp_id, 'TOTAL', NULL, NULL FROM survey_weight
)
SELECT project_id, question, category, option_name, count(*) AS sample_n,
       round(sum(weight) + 1e-10, 1) AS universe,
       round(100 * sum(weight) / max(base_weight) + 1e-10, 1) AS col_per
FROM given JOIN member USING (project_id, resp_id) JOIN base USING (project_id, audience)
JOIN project USING (project_id)
WHERE kind = 'profile' AND audience = 'F25_50'
GROUP BY ALL
