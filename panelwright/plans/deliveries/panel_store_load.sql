WITH fact AS (
    SELECT 'tv_viewing' AS dataset, research_date, resp_id FROM (SELECT DISTINCT * FROM tv_viewing)
    UNION ALL
    SELECT 'web_contact', ts::DATE, resp_id FROM (SELECT DISTINCT * FROM web_contact)
),
person AS (
    SELECT dataset, research_date, resp_id, weight, count(*) AS n
    FROM fact LEFT JOIN panel_day USING (resp_id, research_date) GROUP BY ALL
)
SELECT dataset, research_date, sum(n)::BIGINT AS row_count, sum(if(resp_id IS NULL, n, 0))::BIGINT AS anonymous_rows,
       sum(if(weight IS NULL, 0, n))::BIGINT AS weighted_rows,
       sum(if(resp_id IS NOT NULL AND weight IS NULL, n, 0))::BIGINT AS unweighted_rows,
       count(weight) AS sample_n, coalesce(sum(weight), 0) / 1000 AS active_000,
       100 * coalesce(sum(weight), 0) / max(population) AS active_per
FROM person LEFT JOIN (SELECT research_date, sum(weight) AS population FROM panel_day GROUP BY 1) USING (research_date)
GROUP BY ALL
