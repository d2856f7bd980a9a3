WITH on_site AS (
    SELECT resource_name, resp_id, w, count(*) AS n FROM site WHERE w > 0 AND usetype IN (1, 2, 3) GROUP BY ALL
),
on_ad AS (
    SELECT ad_network, resp_id, w, count(*) AS n FROM ad WHERE ad_network IS NOT NULL AND usetype IN (1, 2) GROUP BY ALL
),
either AS (
    SELECT resource_name, ad_network, resp_id, w, n FROM on_site JOIN (SELECT DISTINCT ad_network FROM on_ad) ON true
    UNION ALL
    SELECT resource_name, ad_network, resp_id, w, n FROM on_ad JOIN (SELECT DISTINCT resource_name FROM on_site) ON true
)
SELECT resource_name, ad_network, sum(w) / 1000 AS reach_000, 100 * sum(w) / max(population) AS reach_per,
       sum(w * n) / 1000 AS ots_000
FROM (SELECT * EXCLUDE (n), sum(n) AS n FROM either GROUP BY ALL) JOIN size ON true
GROUP BY ALL
