WITH urban AS (
    SELECT resp_id, research_date, weight, (sex = 2 AND age BETWEEN 25 AND 54)::INTEGER AS in_target
    FROM panel WHERE city IS NOT NULL
),
urban_base AS (SELECT * FROM urban SEMI JOIN base USING (research_date)),
visit AS (SELECT DISTINCT resource_name, urban.* FROM site_or_internet JOIN urban USING (resp_id, research_date)),
part AS (
    SELECT resource_name, weighted_avg(in_target, weight) AS daily,
           (SELECT weighted_avg(b.in_target, b.weight) FROM urban_base b
            WHERE b.resp_id IN (SELECT resp_id FROM visit x WHERE x.resource_name IS NOT DISTINCT FROM v.resource_name))
               AS cumulative
    FROM visit v GROUP BY resource_name
)
SELECT s.resource_name,
       100 * s.cumulative / (SELECT nullif(weighted_avg(in_target, weight), 0) FROM urban_base) AS affinity,
       100 * s.cumulative / nullif(i.cumulative, 0) AS affinity_internet,
       100 * s.daily / (SELECT nullif(weighted_avg(in_target, weight), 0) FROM urban) AS affinity_adr,
       100 * s.daily / nullif(i.daily, 0) AS affinity_adr_internet
FROM part s JOIN part i ON i.resource_name IS NULL
WHERE s.resource_name IS NOT NULL
