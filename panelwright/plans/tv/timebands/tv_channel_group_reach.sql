WITH grouped AS (
    SELECT channel_id, 'channel' AS group_type, object_name AS group_name FROM channel
    UNION SELECT channel_id, 'holding', holding FROM channel
    UNION SELECT channel_id, 'theme', unnest(themes) FROM channel
),
period AS (
    SELECT grain, research_date, quantile_disc(research_date, 0.5) OVER (PARTITION BY grain, first_day) AS middle
    FROM (SELECT research_date, unnest(['day', 'week', 'month', 'whole']) AS grain,
                 unnest([research_date, date_trunc('week', research_date), date_trunc('month', research_date), NULL])
                     AS first_day
          FROM panel_date)
),
person AS (SELECT resp_id, research_date AS middle, weight FROM panel_day WHERE age BETWEEN 14 AND 44),
reached AS (
    SELECT group_type, group_name, grain, sum(weight) AS reach
    FROM (SELECT group_type, group_name, grain, middle, resp_id
          FROM watched JOIN grouped USING (channel_id) JOIN period USING (research_date)
          GROUP BY ALL HAVING sum(seconds) >= 60)
    JOIN person USING (resp_id, middle) GROUP BY ALL
),
size AS (
    SELECT grain, count(DISTINCT middle) AS periods, sum(weight) AS population
    FROM (SELECT DISTINCT grain, middle FROM period) LEFT JOIN person USING (middle) GROUP BY ALL
)
SELECT group_type, group_name, grain, coalesce(reach, 0) / periods / 1000 AS reach_000,
       100 * coalesce(reach, 0) / population AS reach_per
FROM (SELECT DISTINCT group_type, group_name FROM grouped WHERE group_name IS NOT NULL)
JOIN size ON true LEFT JOIN reached USING (group_type, group_name, grain)
