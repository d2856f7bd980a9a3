WITH aired AS (
    SELECT genre, count(*) AS quantity, sum(length)::BIGINT AS duration_s,
           quantile_disc(DISTINCT research_date, 0.5) AS base_date, unnest(['ADULTS', 'MEN', 'WOMEN']) AS audience
    FROM airing WHERE kind = 'program' AND genre IS NOT NULL GROUP BY genre
),
adult AS (
    SELECT resp_id, research_date AS base_date, weight, unnest(['ADULTS', if(sex = 1, 'MEN', 'WOMEN')]) AS audience
    FROM panel_day WHERE age >= 18
),
viewer AS (
    SELECT DISTINCT genre, resp_id, true AS met FROM contact JOIN airing USING (airing_id) WHERE kind = 'program'
)
SELECT genre, audience, quantity, duration_s, base_date, sum(if(met, weight, 0)) / 1000 AS reach_000,
       100 * sum(if(met, weight, 0)) / sum(weight) AS reach_per
FROM aired LEFT JOIN adult USING (base_date, audience) LEFT JOIN viewer USING (genre, resp_id)
GROUP BY ALL
