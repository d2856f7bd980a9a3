WITH whole AS (SELECT search_month, category, sum(weight) AS total FROM searched GROUP BY ALL)
SELECT search_month, category, brand, round(100 * sum(weight) / nullif(max(total), 0) + 1e-10, 1) AS share_per
FROM searched JOIN whole USING (search_month, category)
GROUP BY ALL
