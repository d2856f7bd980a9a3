WITH band (band, low, high) AS (
    VALUES ('1+', 1, 1e9), ('3+', 3, 1e9), ('5+', 5, 1e9), ('1-3', 1, 3), ('4-7', 4, 7), ('8-20', 8, 20)
),
sums AS (
    SELECT advertiser, audience, band.band, sum(member_weight) AS reach, weighted_avg(n, member_weight) AS frequency
    FROM (SELECT advertiser, resp_id, count(*) AS n FROM contact JOIN campaign USING (airing_id) GROUP BY ALL)
    JOIN base_member USING (resp_id) JOIN band ON n BETWEEN low AND high
    GROUP BY ALL
)
SELECT advertiser, audience, band, coalesce(reach, 0) / 1000 AS reach_000,
       100 * coalesce(reach, 0) / population AS reach_per, frequency
FROM (SELECT DISTINCT advertiser, unnest(['ALL', 'A14_59', 'W25_59']) AS audience FROM campaign)
JOIN band b ON true
LEFT JOIN sums USING (advertiser, audience, band)
LEFT JOIN (SELECT audience, sum(member_weight) AS population FROM base_member GROUP BY ALL) USING (audience)
