WITH person AS (
    SELECT theme, resource_name, resp_id, w, count(DISTINCT contact_id) AS n, list_distinct(list(usetype)) AS uses
    FROM (SELECT *, unnest(themes) AS theme FROM site) WHERE theme IS NOT NULL AND w > 0 GROUP BY ALL
),
loyal AS (SELECT theme, resp_id, count(*) = 1 AS is_loyal FROM person GROUP BY ALL)
SELECT theme, resource_name, sum(w) / 1000 AS reach_000, sum(if(is_loyal, w, 0)) / 1000 AS exclusive_reach_000,
       sum(if(is_loyal, w * n, 0)) / 1000 AS exclusive_ots_000, sum(if(uses = [1], w, 0)) / 1000 AS desktop_only_000,
       sum(if(uses = [2], w, 0)) / 1000 AS mobile_web_only_000, sum(if(uses = [3], w, 0)) / 1000 AS app_only_000
FROM person JOIN loyal USING (theme, resp_id)
GROUP BY ALL
