WITH resident AS (
    SELECT *, unnest(['ALL', if(income_group IN ('A', 'B', 'C'), income_group, 'NA')]) AS audience FROM panel_day
),
city_rated AS (
    SELECT a.*, coalesce(100 * viewed / length / population, 0) AS rating
    FROM (SELECT *, unnest(if(kind = 'spot', ['ALL'], ['A', 'B', 'C', 'NA'])) AS audience FROM city_airing) a
    LEFT JOIN (SELECT city, audience, research_date, sum(weight) AS population FROM resident GROUP BY ALL)
        USING (city, audience, research_date)
    LEFT JOIN (
        SELECT city, audience, airing_id, sum(weight * own) AS viewed
        FROM home_seen JOIN resident USING (resp_id, research_date) GROUP BY ALL
    ) USING (city, audience, airing_id)
),
break_reach AS (
    SELECT city, channel_id, distribution, audience, sum(weight) AS reach
    FROM (
        SELECT DISTINCT a.city, channel_id, distribution, audience, r.resp_id, weight
        FROM city_airing a JOIN home_seen s USING (airing_id)
        JOIN (SELECT * FROM resident SEMI JOIN base USING (resp_id, research_date)) r
            ON r.resp_id = s.resp_id AND r.city = a.city
        WHERE kind = 'break' AND is_contact
    )
    GROUP BY ALL
)
SELECT city, 'advertiser' AS row_kind, advertiser, audience, count(*) AS quantity, sum(rating) AS grp,
       row_number() OVER (PARTITION BY city ORDER BY round(sum(rating), 9) DESC, advertiser) AS place
FROM city_rated JOIN campaign USING (airing_id)
GROUP BY city, advertiser, audience
UNION ALL BY NAME
SELECT b.*, 'break' AS row_kind, coalesce(reach, 0) / 1000 AS cum_reach_000
FROM (
    SELECT city, channel_id, distribution, audience, count(*) AS quantity, sum(rating) AS grp
    FROM city_rated WHERE kind = 'break' GROUP BY ALL
) b
LEFT JOIN break_reach r ON r.city = b.city AND r.channel_id = b.channel_id AND r.audience = b.audience
    AND r.distribution IS NOT DISTINCT FROM b.distribution
