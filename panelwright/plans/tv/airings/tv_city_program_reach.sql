WITH adult AS (
    SELECT *, unnest(if(age >= 25, ['A18_PLUS', 'A25_PLUS'], ['A18_PLUS'])) AS audience FROM base WHERE age >= 18
),
shown AS (
    SELECT *, {'channel_id': channel_id, 'title': title, 'genre': genre} AS programme,
           unnest(['A18_PLUS', 'A25_PLUS']) AS audience
    FROM city_airing WHERE kind = 'program' AND length >= 300
),
reached AS (
    SELECT DISTINCT shown.city, programme, shown.audience, adult.resp_id, weight
    FROM shown JOIN home_seen s USING (airing_id)
    JOIN adult ON adult.resp_id = s.resp_id AND adult.city = shown.city AND adult.audience = shown.audience
    WHERE is_contact
)
SELECT city, unnest(programme), audience, quantity, reach / 1000 AS cum_reach_000, 100 * reach / size AS cum_reach_per
FROM (
    SELECT city, programme, audience, count(airing_id) AS quantity, coalesce(sum(weight), 0) AS reach
    FROM (SELECT * FROM shown UNION ALL BY NAME SELECT * FROM reached) GROUP BY ALL
)
LEFT JOIN (SELECT city, audience, sum(weight) AS size FROM adult GROUP BY ALL) USING (city, audience)
