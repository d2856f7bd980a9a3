WITH numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY resp_id, research_date, resource_name ORDER BY ts) AS session_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY resp_id, research_date, resource_name ORDER BY ts) AS pause
          FROM site)
),
session AS (
    SELECT resource_name, resp_id, w, research_date, own,
           CASE WHEN sum(seconds) >= 60 THEN '60+' WHEN sum(seconds) >= 30 THEN '30-59' ELSE '1-29' END AS band
    FROM numbered GROUP BY resource_name, resp_id, w, research_date, own, session_no HAVING sum(seconds) > 0
),
person AS (
    SELECT resource_name, band, resp_id, w, sum(own) AS own, sum(n) AS n
    FROM (SELECT *, count(*) AS n FROM session GROUP BY ALL) GROUP BY ALL
)
SELECT resource_name, band, sum(n)::BIGINT AS sessions, sum(w) / 1000 AS reach_000,
       sum(own) / max(dates) / 1000 AS adr_000
FROM person JOIN size ON true
GROUP BY ALL
