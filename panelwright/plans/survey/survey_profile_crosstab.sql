WITH ticked AS (
    SELECT DISTINCT project_id, resp_id, weight, question, option_name
    FROM answer JOIN survey_weight USING (project_id, resp_id) JOIN project USING (project_id)
    WHERE kind = 'profile' AND NOT is_boost
),
cell AS (
    SELECT r.project_id, r.question, coalesce(r.option_name, 'TOTAL') AS option_name,
           coalesce(b.option_name, 'TOTAL') AS banner, sum(r.weight) AS weight
    FROM ticked r JOIN ticked b USING (project_id, resp_id)
    WHERE r.question IN ('SEX', 'EDUCATION', 'OCCUPATION', 'INCOME', 'FAMILY_SIZE', 'CHILDREN', 'TOWN_SIZE')
      AND b.question = 'TV_FREQ'
    GROUP BY r.project_id, r.question, CUBE (r.option_name, b.option_name)
)
SELECT project_id, question, c.option_name, c.banner, round(c.weight + 1e-10, 1) AS universe,
       round(100 * c.weight / down.weight + 1e-10, 1) AS col_per,
       round(100 * c.weight / across.weight + 1e-10, 1) AS row_per,
       round(100 * c.weight * whole.weight / down.weight / across.weight + 1e-10) AS affinity
FROM cell c
JOIN cell down USING (project_id, question)
JOIN cell across USING (project_id, question)
JOIN cell whole USING (project_id, question)
WHERE down.option_name = 'TOTAL' AND down.banner = c.banner
  AND across.option_name = c.option_name AND across.banner = 'TOTAL'
  AND whole.option_name = 'TOTAL' AND whole.banner = 'TOTAL'
