WITH period_date AS (
    SELECT research_date, unnest(['whole', date_trunc('week', research_date)::VARCHAR]) AS period FROM panel_date
),
resident AS (
    SELECT period, resp_id, city, weight
    FROM (SELECT period, quantile_disc(research_date, 0.5) AS research_date FROM period_date GROUP BY 1)
    JOIN panel_day USING (research_date)
),
offer AS (
    SELECT market.city, c.channel_id AS viewed_id, unnest([c.channel_id, NULL]) AS channel_id
    FROM (SELECT DISTINCT city FROM channel WHERE city IS NOT NULL) market JOIN channel c ON coalesce(c.city, market.city) = market.city
),
reached AS (
    SELECT period, city, o.channel_id, resp_id, r.weight
    FROM (SELECT resp_id, research_date, channel_id AS viewed_id, seconds FROM set_viewing WHERE set_name = 'HOME')
    JOIN period_date USING (research_date) JOIN resident r USING (period, resp_id) JOIN offer o USING (city, viewed_id)
    GROUP BY ALL HAVING sum(seconds) >= 60
),
cell AS (
    SELECT o.city, o.channel_id, sum(if(period = 'whole', weight, 0)) AS whole, sum(if(period <> 'whole', weight, 0)) AS weeks
    FROM (SELECT DISTINCT city, channel_id FROM offer) o
    LEFT JOIN reached r ON r.city = o.city AND r.channel_id IS NOT DISTINCT FROM o.channel_id
    GROUP BY ALL
),
city_size AS (
    SELECT city, sum(weight) FILTER (period = 'whole') AS whole, sum(weight) FILTER (period <> 'whole') AS weeks
    FROM resident GROUP BY 1
)
SELECT city, channel_id, cell.whole / 1000 AS reach_000, 100 * cell.whole / city_size.whole AS reach_per,
       cell.weeks / 1000 / (SELECT count(DISTINCT period) - 1 FROM period_date) AS av_week_reach_000,
       100 * cell.weeks / city_size.weeks AS av_week_reach_per
FROM cell LEFT JOIN city_size USING (city)
