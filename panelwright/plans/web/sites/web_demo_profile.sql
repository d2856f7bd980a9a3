WITH long AS (
    SELECT resp_id, weight, unnest(['sex', 'education', 'income_group', 'region']) AS attribute,
           unnest([sex::VARCHAR, education, income_group, region]) AS attribute_value
    FROM base SEMI JOIN media USING (resp_id)
),
visitor AS (
    SELECT *, sum(w) OVER (PARTITION BY resource_name) AS site_weight
    FROM (SELECT DISTINCT resource_name, resp_id, w FROM site)
)
SELECT resource_name, attribute, attribute_value, count(*) AS sample_n, sum(w) / 1000 AS reach_000,
       100 * sum(w) / max(site_weight) AS profile_per, 100 * sum(w) / max(online) AS penetration_per
FROM visitor
JOIN (SELECT *, sum(weight) OVER (PARTITION BY attribute, attribute_value) AS online FROM long) USING (resp_id)
GROUP BY ALL
