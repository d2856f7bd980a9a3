WITH whole AS (SELECT search_month, category, sum(weight) AS total FROM searched GROUP BY ALL)
SELECT search_month, category, if(resource_type = 'search_engine', 'search_engine', 'ecommerce') AS resource_group,
       sum(weight) / 1000 AS qcnt_000, max(total) / 1000 AS category_qcnt_000,
       round(100 * sum(weight) / nullif(max(total), 0) + 1e-10, 1) AS resource_per
FROM searched JOIN whole USING (search_month, category)
GROUP BY ALL
