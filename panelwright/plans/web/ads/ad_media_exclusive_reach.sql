WITH met AS (
    SELECT side, resource_name AS object_name, resp_id, w FROM site WHERE w > 0 AND list_contains(themes, 'video')
    UNION
    SELECT side, ad_network, resp_id, w FROM ad
    WHERE ad_network IS NOT NULL AND area_type = 'network' AND usetype IN (1, 2)
)
SELECT side, object_name, sum(w) / 1000 AS reach_000, sum(if(on_both_sides, 0, w)) / 1000 AS exclusive_reach_000
FROM (SELECT *, EXISTS (SELECT 1 FROM met o WHERE o.resp_id = met.resp_id AND o.side <> met.side) AS on_both_sides
      FROM met)
GROUP BY side, object_name
