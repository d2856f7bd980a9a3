SELECT dataset, date_trunc('month', d)::DATE AS data_month, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d) AS day_count, count(*) AS row_count
FROM (
    SELECT 'panel_day' AS dataset, research_date AS d FROM panel_day
    UNION ALL SELECT 'tv_viewing', research_date FROM tv_viewing
    UNION ALL SELECT 'tv_airing', research_date FROM tv_airing
    UNION ALL SELECT 'web_contact', ts::DATE FROM web_contact
    UNION ALL SELECT 'search_activity', search_month FROM search_activity
)
GROUP BY ALL
