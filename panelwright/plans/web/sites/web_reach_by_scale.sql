WITH person AS (
    SELECT resource_name, resp_id, w, count(DISTINCT research_date) AS active, count(*) AS n,
           sum(seconds) / 60 / max(dates) AS spent
    FROM site JOIN size ON true WHERE w > 0 GROUP BY ALL
)
SELECT resource_name, scale_name, band, count(*) FILTER (inside) AS sample_n, sum(if(inside, w, 0)) / 1000 AS reach_000
FROM (
    SELECT *, unnest(['days', 'days', 'contacts', 'contacts', 'minutes', 'minutes']) AS scale_name,
           unnest(['1-5', '10-20', '2-10', '20-50', '0-30', '30-60']) AS band,
           unnest([active <= 5, active BETWEEN 10 AND 20, n BETWEEN 2 AND 10, n BETWEEN 20 AND 50,
                   spent < 30, spent >= 30 AND spent < 60]) AS inside
    FROM person
)
GROUP BY ALL
