SELECT e.entry_id, c.entry_id AS context_id, e.kind, e.sys_name, c.sys_name AS context_name
FROM survey_dict e JOIN survey_dict c ON c.entry_id = e.parent_id
WHERE e.kind = 'option' AND regexp_matches(e.sys_name, 'DAILY|WEEKLY') AND starts_with(c.sys_name, 'TOUCH_')
UNION
SELECT e.entry_id, c.entry_id, e.kind, e.sys_name, c.sys_name
FROM survey_dict e JOIN survey_dict c ON c.entry_id = e.category_id
WHERE e.kind = 'project' AND e.dt_begin = DATE '2025-03-01' AND regexp_matches(c.sys_name, 'SNACK|FOOD')
UNION
SELECT e.entry_id, c.entry_id, e.kind, e.sys_name, c.sys_name
FROM survey_dict e
JOIN survey_dict l ON l.kind = 'brand_category' AND l.parent_id = e.entry_id
JOIN survey_dict c ON c.entry_id = l.category_id
WHERE e.kind = 'brand' AND regexp_matches(e.entry_text_eng, '^[A-M]') AND regexp_matches(c.sys_name, 'SNACK|TELE')
