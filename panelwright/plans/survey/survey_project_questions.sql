SELECT project_id, property_id, sys_name AS question, entry_text AS question_text,
       NOT min(is_boost) AS in_main, max(is_boost) AS in_boost
FROM survey_answer LEFT JOIN survey_dict ON entry_id = property_id
GROUP BY ALL
