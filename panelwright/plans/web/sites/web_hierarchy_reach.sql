WITH visit AS (
    SELECT CASE grouping(holding, resource_name, object_id) WHEN 0 THEN 'product' WHEN 1 THEN 'resource'
                WHEN 3 THEN 'holding' ELSE 'total' END AS tree_level,
           holding, resource_name, object_id, resp_id, w, own
    FROM media WHERE kind = 'product'
    GROUP BY resp_id, w, research_date, own, ROLLUP (holding, resource_name, object_id)
)
SELECT tree_level, holding, resource_name, object_id, sum(w) / 1000 AS reach_000,
       sum(own) / max(dates) / 1000 AS adr_000
FROM (SELECT * EXCLUDE (own), sum(own) AS own FROM visit GROUP BY ALL) JOIN size ON true
GROUP BY ALL
