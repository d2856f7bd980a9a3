WITH advertised AS (
    SELECT DISTINCT airing_id, factor, cost_rub, p.category, p.advertiser, p.brand
    FROM (SELECT *, unnest(products) AS p FROM spot WHERE issue_status = 'R')
)
SELECT date_trunc('month', research_date)::DATE AS research_month, category, advertiser, brand, count(*) AS quantity,
       sum(coalesce(rating, 0) * factor) AS stand_rtg_sum, avg(coalesce(rating, 0) * factor) AS stand_rtg_avg,
       sum(coalesce(cost_rub, 0))::DECIMAL(28, 2) AS cost_rub
FROM advertised JOIN rated USING (airing_id)
WHERE audience = 'ALL'
GROUP BY ALL
