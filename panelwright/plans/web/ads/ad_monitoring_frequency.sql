WITH exposed AS (
    SELECT grain, period_start, advertiser, brand, resp_id, weight, count(*) AS n
    FROM contact JOIN period USING (research_date) JOIN period_person USING (grain, period_start, resp_id)
    WHERE side = 'ad' AND kind = 'ad' AND grain <> 'day' GROUP BY ALL
    UNION ALL
    SELECT 'whole', NULL, advertiser, brand, resp_id, w, count(*) FROM ad GROUP BY ALL
)
SELECT grain, period_start, advertiser, brand, sum(weight * n) / 1000 AS ots_000,
       100 * sum(weight * n) / sum(sum(weight * n)) OVER (PARTITION BY grain, period_start) AS sov_per,
       sum(weight) / 1000 AS reach_000, sum(weight * n) / sum(weight) AS frequency,
       sum(if(n BETWEEN 2 AND 4, weight, 0)) / 1000 AS reach_2_4_000,
       sum(if(n BETWEEN 5 AND 10, weight, 0)) / 1000 AS reach_5_10_000
FROM exposed
GROUP BY grain, period_start, advertiser, brand
