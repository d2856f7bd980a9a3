WITH visitor AS (
    SELECT DISTINCT ts::DATE AS research_date, resource_name, resp_id
    FROM web_contact JOIN media_catalog USING (object_id) WHERE side = 'media' AND resource_name IS NOT NULL
),
panel AS (SELECT *, sum(weight) OVER (PARTITION BY research_date) AS population FROM panel_day WHERE age >= 12)
SELECT research_date, resource_name, count(*) AS sample_n, sum(weight) / 1000 AS reach_000,
       100 * sum(weight) / max(population) AS reach_per
FROM visitor JOIN panel USING (resp_id, research_date)
GROUP BY ALL
