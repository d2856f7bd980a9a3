WITH person AS (
    SELECT date_trunc('month', research_date)::DATE AS research_month, resp_id, region, weight,
           sum(weight) OVER (PARTITION BY research_date, region) AS population
    FROM panel_day
    WHERE research_date IN (
        SELECT quantile_disc(research_date, 0.5) FROM panel_date GROUP BY date_trunc('month', research_date))
),
viewer AS (
    SELECT date_trunc('month', research_date)::DATE AS research_month, resp_id, channel_id
    FROM watched GROUP BY ALL HAVING sum(seconds) >= 60
)
SELECT research_month, region, channel_id, count(*) AS sample_n,
       if(count(*) < 5, NULL, sum(weight) / 1000) AS reach_000,
       if(count(*) < 5, NULL, 100 * sum(weight) / max(population)) AS reach_per, count(*) < 5 AS suppressed
FROM viewer JOIN person USING (research_month, resp_id)
GROUP BY ALL
