named AS (
    SELECT a.* REPLACE (coalesce(a.weight, 0) AS weight), b.brand, b.master_brand_id,
           c.dashboard_category AS category
    FROM search_activity a
    LEFT JOIN search_dict b ON b.brand_id = a.brand_id
    LEFT JOIN search_dict c
        ON c.category1_id = a.category1_id AND c.category2_id = a.category2_id AND c.category3_id = a.category3_id
),
searched AS (SELECT * FROM named WHERE brand IS NOT NULL AND category IS NOT NULL),
profiled AS (SELECT * FROM searched JOIN search_socdem USING (subject_id, search_month)),
gate AS (
    SELECT *, (sample_n + lag(sample_n) OVER months + lag(sample_n, 2) OVER months) / 3 AS mean_sample,
           lag(search_month, 2) OVER months AS window_start
    FROM (SELECT search_month, category, brand, count(DISTINCT subject_id) AS sample_n FROM profiled GROUP BY ALL)
    WINDOW months AS (PARTITION BY category, brand ORDER BY search_month)
)
