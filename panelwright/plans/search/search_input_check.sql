WITH monthly AS (
    SELECT n.search_month, count(*) AS row_count, count(*) - count(brand) AS no_brand,
           count(*) - count(category) AS no_category, count(*) - count(d.subject_id) AS no_socdem,
           count(brand || category) AS usable
    FROM named n LEFT JOIN search_socdem d ON d.subject_id = n.subject_id AND d.search_month = n.search_month
    GROUP BY ALL
)
SELECT *,
       ARRAY(SELECT brand FROM search_dict WHERE brand IS NOT NULL
             EXCEPT SELECT brand FROM searched s WHERE s.search_month = m.search_month
             ORDER BY 1) AS missing_brands,
       ARRAY(SELECT dashboard_category FROM search_dict WHERE dashboard_category IS NOT NULL
             EXCEPT SELECT category FROM searched s WHERE s.search_month = m.search_month
             ORDER BY 1) AS missing_categories,
       (SELECT count(*) >= 2 FROM monthly e WHERE e.search_month < m.search_month) AS enough_history
FROM monthly m
