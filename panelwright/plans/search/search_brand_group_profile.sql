WITH monthly AS (
    SELECT search_month, category, count(DISTINCT subject_id) AS n,
           sum(weight) FILTER (age_group IS NOT NULL) AS total,
           if(count(DISTINCT brand) > 5, 'more than 5 brands', string_agg(DISTINCT brand, ', ' ORDER BY brand))
               AS brand_group
    FROM profiled GROUP BY ALL
),
kept AS (
    SELECT * FROM monthly
    WINDOW months AS (PARTITION BY category, brand_group ORDER BY search_month)
    QUALIFY n + lag(n) OVER months + lag(n, 2) OVER months >= 60
)
SELECT search_month, category, age_group, brand_group, sum(weight) / 1000 AS qcnt_000,
       round(100 * sum(weight) / nullif(max(total), 0) + 1e-10, 1) AS age_per
FROM profiled JOIN kept USING (search_month, category)
WHERE age_group IS NOT NULL
GROUP BY ALL
