WITH buyer AS (
    SELECT c.channel_id, resp_id, research_date,
           weight / sum(weight) OVER (PARTITION BY channel_id, research_date) AS part
    FROM channel c
    JOIN panel_day p ON p.sex = coalesce(c.buying_audience.sex, p.sex)
        AND p.age BETWEEN coalesce(c.buying_audience.age_from, 0) AND coalesce(c.buying_audience.age_to, 999)
    WHERE c.buying_audience IS NOT NULL
),
sold AS (
    SELECT airing_id AS break_airing_id, 100 * sum(part * coalesce(own, 0) / length) AS sales
    FROM airing JOIN buyer USING (channel_id, research_date) LEFT JOIN seen USING (airing_id, resp_id, research_date)
    WHERE kind = 'break' GROUP BY ALL
)
SELECT s.airing_id, s.channel_id, advertiser, brand, model, category, sales AS break_sales_rtg_per,
       sales * factor AS break_stand_sales_rtg_per, 100 * b.rating / nullif(sales, 0) AS break_sales_affinity
FROM (SELECT DISTINCT airing_id, channel_id, break_airing_id, factor, p.advertiser, p.brand, p.model, p.category
      FROM (SELECT *, unnest(products) AS p FROM spot WHERE issue_status = 'R')) s
LEFT JOIN sold USING (break_airing_id)
LEFT JOIN rated b ON b.airing_id = s.break_airing_id AND b.audience = 'ALL'
