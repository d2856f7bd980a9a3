WITH visit AS (
    SELECT theme, resource_name, resp_id, w, own
    FROM (SELECT *, unnest(themes) AS theme FROM site) WHERE theme IS NOT NULL
    GROUP BY resp_id, w, research_date, own, theme, ROLLUP (resource_name)
)
SELECT theme, resource_name, sum(w) / 1000 AS reach_000, 100 * sum(w) / max(population) AS reach_per,
       sum(own) / max(dates) / 1000 AS adr_000
FROM (SELECT * EXCLUDE (own), sum(own) AS own FROM visit GROUP BY ALL) JOIN size ON true
GROUP BY ALL
