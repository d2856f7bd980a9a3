WITH buyer AS (
    SELECT c.channel_id, resp_id, research_date, weight
    FROM channel c
    LEFT JOIN panel_day p ON p.sex = coalesce(c.buying_audience.sex, p.sex)
        AND p.age BETWEEN coalesce(c.buying_audience.age_from, 0) AND coalesce(c.buying_audience.age_to, 999)
    WHERE c.buying_audience IS NOT NULL
),
viewed AS (
    SELECT b.channel_id, sum(if(b.channel_id = w.channel_id, w.weight * seconds, 0)) AS own,
           sum(w.weight * seconds) AS total
    FROM buyer b JOIN watched w USING (resp_id, research_date) GROUP BY ALL
)
SELECT channel_id, coalesce(u, 0) / (SELECT count(*) FROM panel_date) / 1000 AS universe_000,
       100 * coalesce(own, 0) / 86400 / u AS rtg_per, 100 * own / total AS share_per
FROM (SELECT channel_id, sum(weight) AS u FROM buyer GROUP BY ALL) LEFT JOIN viewed USING (channel_id)
