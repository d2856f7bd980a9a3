WITH net (net, option_name) AS (
    VALUES ('WEEKLY_PLUS', 'DAILY'), ('WEEKLY_PLUS', 'WEEKLY'),
           ('MONTHLY_PLUS', 'DAILY'), ('MONTHLY_PLUS', 'WEEKLY'), ('MONTHLY_PLUS', 'MONTHLY')
),
given AS (
    SELECT DISTINCT project_id, resp_id, question, brand, category, net.net
    FROM answer JOIN net USING (option_name) JOIN project USING (project_id)
    WHERE kind = 'profile' AND starts_with(question, 'TOUCH_')
),
cell AS (
    SELECT project_id, question, brand, category, net, audience, count(*) AS sample_n,
           sum(weight) AS weight, sum(weight) / max(base_weight) AS part
    FROM given JOIN member USING (project_id, resp_id) JOIN base USING (project_id, audience)
    WHERE audience IN ('ALL', 'M12_24', 'M25_44', 'M45_64', 'F12_24', 'F25_44', 'F45_64')
    GROUP BY ALL
)
SELECT c.* EXCLUDE (weight, part), round(c.weight + 1e-10, 1) AS universe,
       round(100 * c.part + 1e-10, 1) AS col_per, round(100 * c.weight / e.weight + 1e-10, 1) AS row_per,
       round(100 * c.part / e.part + 1e-10) AS affinity
FROM cell c
JOIN cell e ON e.audience = 'ALL' AND e.project_id = c.project_id AND e.question = c.question AND e.net = c.net
    AND e.brand IS NOT DISTINCT FROM c.brand AND e.category IS NOT DISTINCT FROM c.category
