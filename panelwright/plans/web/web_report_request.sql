WITH person AS (
    SELECT resource_name, {'code': usetype} AS way, resp_id, w, count(*) AS n,
           usetype IS NOT NULL AND count(usetype) OVER (PARTITION BY resource_name, resp_id) = 1 AS only_way
    FROM site WHERE w > 0 GROUP BY resource_name, usetype, resp_id, w
),
weekly AS (
    SELECT resource_name, way,
           sum(weight) / (SELECT count(DISTINCT period_start) FROM period WHERE grain = 'week') AS reach
    FROM (SELECT DISTINCT resource_name, {'code': usetype} AS way, resp_id, grain, period_start
          FROM site JOIN period USING (research_date) WHERE grain = 'week')
    JOIN period_person USING (grain, period_start, resp_id) GROUP BY resource_name, way
)
SELECT 'resources_by_use_type' AS request, resource_name, way.code AS usetype, coalesce(sum(w), 0) / 1000 AS reach_000,
       coalesce(max(reach), 0) / 1000 AS awr_000, sum(w * n) / sum(w) AS frequency,
       sum(if(only_way, w, 0)) / 1000 AS exclusive_use_reach_000,
       sum(if(n >= 5, w, 0)) / 1000 AS contacts_5_plus_reach_000,
       count(resp_id) AS sample_n
FROM (SELECT * FROM person FULL JOIN weekly USING (resource_name, way))
GROUP BY ALL
