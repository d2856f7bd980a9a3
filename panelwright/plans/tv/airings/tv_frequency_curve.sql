WITH numbered AS (
    SELECT advertiser, airing_id,
           row_number() OVER (PARTITION BY advertiser ORDER BY research_date, start_s, airing_id) AS step
    FROM campaign JOIN spot USING (airing_id)
),
-- Each person's number of contacts, and the steps during which it holds.
standing AS (
    SELECT advertiser, weight, step AS since, lead(step, 1, 1000000000) OVER own AS until, row_number() OVER own AS n
    FROM numbered JOIN contact USING (airing_id) JOIN base USING (resp_id)
    WINDOW own AS (PARTITION BY advertiser, resp_id ORDER BY step)
)
SELECT c.advertiser, airing_id, step, sum(if(n >= 1, weight, 0)) / 1000 AS reach_1_plus_000,
       sum(if(n >= 3, weight, 0)) / 1000 AS reach_3_plus_000,
       sum(if(n BETWEEN 4 AND 7, weight, 0)) / 1000 AS reach_4_7_000,
       sum(n * weight) / sum(weight) AS frequency
FROM numbered c LEFT JOIN standing s ON s.advertiser = c.advertiser AND step >= since AND step < until
GROUP BY ALL
