answer AS (
    SELECT a.*, q.sys_name AS question, o.sys_name AS option_name, b.sys_name AS brand, c.sys_name AS category
    FROM survey_answer a
    JOIN survey_dict q ON q.entry_id = a.property_id
    JOIN survey_dict o ON o.entry_id = a.property_option_id
    LEFT JOIN survey_dict b ON b.entry_id = a.brand_id
    LEFT JOIN survey_dict c ON c.entry_id = a.category_id
),
project AS (
    SELECT p.entry_id AS project_id, p.kind, p.parent_id, p.category_id, c.sys_name AS pool, p.dt_begin
    FROM survey_dict p LEFT JOIN survey_dict c ON c.entry_id = p.category_id
    WHERE p.kind IN ('project', 'profile')
),
wave AS (
    SELECT *, count(*) OVER (PARTITION BY pool) AS waves FROM project WHERE kind = 'project' AND pool IS NOT NULL
),
-- Every answer that describes a project's respondents, as the text QUESTION=OPTION.
trait AS (
    SELECT p.project_id, a.resp_id, q.sys_name || '=' || o.sys_name AS trait
    FROM project p
    JOIN survey_answer a ON a.project_id = p.project_id OR (a.project_id = p.parent_id AND NOT a.is_boost)
    LEFT JOIN survey_dict q ON q.entry_id = a.property_id
    LEFT JOIN survey_dict o ON o.entry_id = a.property_option_id
),
sex_age (audience, sex, youngest, oldest) AS (
    VALUES ('F25_50', 'FEMALE', 25, 50), ('F30_60', 'FEMALE', 30, 60),
           ('F12_24', 'FEMALE', 12, 24), ('F25_44', 'FEMALE', 25, 44), ('F45_64', 'FEMALE', 45, 64),
           ('M12_24', 'MALE', 12, 24), ('M25_44', 'MALE', 25, 44), ('M45_64', 'MALE', 45, 64)
),
qualified AS (
    SELECT DISTINCT project_id, resp_id, 'ALL' AS audience FROM trait
    UNION ALL (
        SELECT project_id, resp_id, audience FROM trait JOIN sex_age ON trait.trait = 'SEX=' || sex
        INTERSECT
        SELECT project_id, resp_id, audience
        FROM trait JOIN sex_age ON trait.trait BETWEEN 'AGE=A' || youngest AND 'AGE=A' || oldest
    )
    UNION ALL (
        SELECT project_id, resp_id, 'URBAN_PARENTS' FROM trait WHERE trait.trait = 'CHILDREN=YES'
        INTERSECT
        SELECT project_id, resp_id, 'URBAN_PARENTS' FROM trait
        WHERE trait.trait IN ('TOWN_SIZE=LARGE', 'TOWN_SIZE=CAPITAL')
        INTERSECT
        SELECT project_id, resp_id, 'URBAN_PARENTS' FROM trait
        WHERE trait.trait IN ('INCOME=MIDDLE', 'INCOME=HIGH')
    )
    UNION ALL
    SELECT DISTINCT project_id, resp_id, 'WOMEN' FROM trait WHERE trait.trait = 'SEX=FEMALE'
),
member AS (SELECT * FROM qualified JOIN survey_weight USING (project_id, resp_id)),
base AS (SELECT project_id, audience, count(*) AS base_n, sum(weight) AS base_weight FROM member GROUP BY ALL),
pooled_qualified AS (
    SELECT DISTINCT pool, resp_id, 'ALL' AS audience FROM trait JOIN wave USING (project_id)
    UNION ALL (
        SELECT pool, resp_id, audience
        FROM trait JOIN wave USING (project_id) JOIN sex_age ON trait.trait = 'SEX=' || sex
        INTERSECT
        SELECT pool, resp_id, audience
        FROM trait JOIN wave USING (project_id)
        JOIN sex_age ON trait.trait BETWEEN 'AGE=A' || youngest AND 'AGE=A' || oldest
    )
),
pooled_member AS (
    SELECT pool, waves, project_id, parent_id, resp_id, weight, audience,
           sum(weight) OVER (PARTITION BY pool, audience) AS base_weight
    FROM survey_weight JOIN wave USING (project_id) JOIN pooled_qualified USING (pool, resp_id)
)
