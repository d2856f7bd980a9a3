WITH visible AS (
    SELECT m.project_id, m.resp_id, question, category, option_name
    FROM pooled_member m
    JOIN answer a ON a.resp_id = m.resp_id
        AND (a.project_id = m.project_id OR (a.project_id = m.parent_id AND NOT a.is_boost))
),
given AS (
    SELECT * REPLACE (NULL AS category) FROM visible
    WHERE question IN ('SEX', 'USE_FREQ') OR (question = 'INCOME' AND option_name = 'HIGH')
    UNION
    SELECT project_id, resp_id, question, NULL, 'MIDDLE_OR_HIGH' FROM visible
    WHERE question = 'INCOME' AND option_name IN ('MIDDLE', 'HIGH')
    UNION
    SELECT project_id, resp_id, question, category, NULL FROM visible
    WHERE question = 'TOUCH_VENUE' AND option_name IN ('DAILY', 'WEEKLY')
    UNION
    SELECT project_id, resp_id, 'TOTAL', NULL, NULL FROM survey_weight
)
SELECT pool AS project_category, question, category, option_name, count(*) AS sample_n,
       round(sum(weight) / max(waves) + 1e-10, 1) AS universe,
       round(100 * sum(weight) / max(base_weight) + 1e-10, 1) AS col_per
FROM given JOIN pooled_member USING (project_id, resp_id)
WHERE audience = 'ALL'
GROUP BY ALL
