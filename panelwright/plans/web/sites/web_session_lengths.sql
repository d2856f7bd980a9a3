WITH page_view AS (
    SELECT DISTINCT contact_id, resp_id, resource_name, ts, ts::DATE AS research_date, greatest(duration_s, 0) AS seconds
    FROM web_contact JOIN media_catalog USING (object_id)
    WHERE side = 'media' AND resp_id IS NOT NULL AND kind = 'product' AND resource_name IS NOT NULL
      AND received_at <= ts + INTERVAL 10 DAYS
),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER visit + INTERVAL 30 MINUTES, true)::INT AS opens
    FROM page_view WINDOW visit AS (PARTITION BY resp_id, resource_name, research_date ORDER BY ts)
),
web_session AS (
    SELECT resp_id, resource_name, research_date, session_no, sum(seconds) AS seconds, count(*) AS depth
    FROM (SELECT *, sum(opens) OVER (PARTITION BY resp_id, resource_name, research_date ORDER BY ts) AS session_no FROM marked)
    GROUP BY ALL
)
SELECT resource_name,
       CASE WHEN seconds = 0 THEN '0' WHEN seconds < 30 THEN '1-29' WHEN seconds < 60 THEN '30-59'
            WHEN seconds < 300 THEN '60-299' WHEN seconds < 1800 THEN '300-1799' ELSE '1800+' END AS length_band,
       CASE WHEN depth = 1 THEN '1' WHEN depth < 5 THEN '2-4' WHEN depth < 11 THEN '5-10' ELSE '11+' END AS depth_band,
       count(*) AS sessions, 100 * count(*) / sum(count(*)) OVER (PARTITION BY resource_name) AS sessions_per,
       avg(seconds) AS mean_length_s, count(DISTINCT resp_id) AS sample_n, sum(if(age >= 12, weight, 0)) / 1000 AS sessions_000
FROM web_session LEFT JOIN panel_day USING (resp_id, research_date)
GROUP BY 1, 2, 3
