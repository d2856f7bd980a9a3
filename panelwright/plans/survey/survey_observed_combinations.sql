WITH combination AS (
    SELECT DISTINCT coalesce(a.category_id, l.category_id) AS category_id, a.brand_id, a.property_id,
           a.category_id IS NULL AND l.category_id IS NOT NULL AS is_filled
    FROM survey_answer a
    LEFT JOIN (SELECT * FROM survey_dict WHERE kind = 'brand_category' AND category_id IS NOT NULL) l
        ON l.parent_id = a.brand_id
)
SELECT x.*, c.sys_name AS category, b.sys_name AS brand, q.sys_name AS question
FROM combination x
LEFT JOIN survey_dict c ON c.entry_id = x.category_id
LEFT JOIN survey_dict b ON b.entry_id = x.brand_id
LEFT JOIN survey_dict q ON q.entry_id = x.property_id
