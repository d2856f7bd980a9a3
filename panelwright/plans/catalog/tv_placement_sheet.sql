WITH listed AS (
    SELECT DISTINCT airing_id, research_date, floor(start_s / 3600)::INT AS hour, channel_id, end_s - start_s AS length,
           nullif(product.category, '') AS category, nullif(product.advertiser, '') AS advertiser,
           nullif(product.brand, '') AS brand, nullif(product.model, '') AS model
    FROM (SELECT *, unnest(products) AS product FROM tv_airing WHERE kind = 'spot' AND issue_status = 'R')
    WHERE product IS NOT NULL
)
SELECT category, advertiser, brand, model, printf('%s %02dh %d', research_date::VARCHAR, hour, channel_id) AS heading,
       dense_rank() OVER (ORDER BY research_date, hour, channel_id)::INT AS place, sum(length)::BIGINT AS duration_s
FROM listed
GROUP BY category, advertiser, brand, model, research_date, hour, channel_id
