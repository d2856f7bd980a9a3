SELECT (row_number() OVER (ORDER BY round(grp_all, 9) DESC, advertiser))::INTEGER AS place, *
FROM (
    SELECT advertiser, count(DISTINCT airing_id) AS quantity,
           coalesce(sum(rating) FILTER (audience = 'ALL'), 0) AS grp_all,
           coalesce(sum(rating) FILTER (audience = 'ADULTS'), 0) AS grp_adults
    FROM campaign JOIN rated USING (airing_id) GROUP BY ALL
)
QUALIFY place <= 100
