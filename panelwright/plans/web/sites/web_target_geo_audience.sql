WITH person AS (
    SELECT resp_id, weight, audience, geography, sum(weight) OVER (PARTITION BY audience, geography) AS u
    FROM (SELECT *, unnest(['COUNTRY', if(city IS NULL, NULL, 'CITIES')]) AS geography
          FROM (SELECT *, unnest(['ALL', if(sex = 2 AND age BETWEEN 25 AND 44, 'W25_44', NULL),
                       if(income_group = 'C' OR (income_group = 'B' AND education = 'higher'), 'AFFLUENT', NULL)])
                       AS audience
                FROM base))
    WHERE audience IS NOT NULL AND geography IS NOT NULL
),
visitor AS (
    SELECT DISTINCT resource_name, resp_id,
           unnest(['ALL', CASE WHEN usetype = 1 THEN 'DESKTOP' WHEN usetype IN (2, 3) THEN 'MOBILE' END]) AS use_set
    FROM site
)
SELECT audience, geography, use_set, resource_name, sum(weight) / 1000 AS reach_000, max(u) / 1000 AS universe_000,
       100 * sum(weight) / max(u) AS reach_per
FROM visitor JOIN person USING (resp_id) WHERE use_set IS NOT NULL
GROUP BY ALL
