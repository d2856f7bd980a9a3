WITH score AS (
    SELECT project_id, resp_id, brand_id, max(try_cast(trim(a.answer) AS INTEGER)) AS score
    FROM answer a
    WHERE question = 'RECOMMEND' AND option_name = 'SCORE' AND NOT is_boost
      AND regexp_full_match(trim(a.answer, ' '), '[+-]?[0-9]{1,9}')
    GROUP BY ALL
),
link AS (
    SELECT DISTINCT parent_id AS brand_id, category_id FROM survey_dict
    WHERE kind = 'brand_category' AND parent_id IS NOT NULL
)
SELECT project_id, resp_id, brand_id, weight, audience IS NOT NULL AS in_target,
       if(audience IS NULL, 0, coalesce(score.score, 0)) AS response
FROM survey_weight JOIN project USING (project_id) JOIN link USING (category_id)
LEFT JOIN (SELECT * FROM qualified WHERE audience = 'WOMEN') USING (project_id, resp_id)
LEFT JOIN score USING (project_id, resp_id, brand_id)
WHERE kind = 'project'
