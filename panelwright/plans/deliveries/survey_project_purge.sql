SELECT table_name, project_id, count(*) AS before_count,
       count(*) FILTER ((kind = 'project' AND dt_end < DATE '2025-01-01') IS NOT TRUE) AS after_count
FROM (
    SELECT if(is_boost, 'boost_answer', 'answer') AS table_name, project_id FROM survey_answer
    UNION ALL SELECT 'weight', project_id FROM survey_weight
)
LEFT JOIN survey_dict ON entry_id = project_id
GROUP BY ALL
