panel_date AS (SELECT DISTINCT research_date FROM panel_day),
panel AS (SELECT * FROM panel_day WHERE age >= 12),
base AS (SELECT * FROM panel WHERE research_date = (SELECT quantile_disc(research_date, 0.5) FROM panel_date)),
size AS (
    SELECT (SELECT count(*) FROM panel_date) AS dates, (SELECT sum(weight) FROM base) AS population,
           (SELECT sum(weight) FROM panel) AS person_days
),
-- Panelists' distinct contacts, with that day's weight (own) and the base day's (w, 0 if absent).
contact AS (
    SELECT c.contact_id, c.ts, c.side, c.resp_id, c.usetype, c.area_type, p.research_date, p.weight AS own,
           coalesce(b.weight, 0) AS w, greatest(coalesce(c.duration_s, 0), 0) AS seconds, m.* EXCLUDE (city)
    FROM (SELECT DISTINCT * FROM web_contact) c
    JOIN panel p ON p.resp_id = c.resp_id AND p.research_date = c.ts::DATE
    LEFT JOIN base b ON b.resp_id = c.resp_id
    LEFT JOIN media_catalog m ON m.object_id = c.object_id
),
media AS (SELECT * FROM contact WHERE side = 'media'),
site AS (SELECT * FROM media WHERE resource_name IS NOT NULL),
site_or_internet AS (SELECT * FROM site UNION ALL SELECT * REPLACE (NULL AS resource_name) FROM media),
ad AS (SELECT * FROM contact WHERE side = 'ad' AND kind = 'ad' AND w > 0),
by_sex AS (
    SELECT resp_id, audience, sum(weight) OVER (PARTITION BY audience) AS audience_weight
    FROM (SELECT *, unnest(['ALL', if(sex = 1, 'MEN', 'WOMEN')]) AS audience FROM base)
),
period AS (
    SELECT *, quantile_disc(research_date, 0.5) OVER (PARTITION BY grain, period_start) AS middle
    FROM (SELECT *, date_trunc(grain, research_date)::DATE AS period_start
          FROM (SELECT research_date, unnest(['day', 'week', 'month']) AS grain FROM panel_date))
),
period_person AS (
    SELECT grain, period_start, resp_id, weight
    FROM (SELECT DISTINCT grain, period_start, middle FROM period) JOIN panel ON research_date = middle
)
