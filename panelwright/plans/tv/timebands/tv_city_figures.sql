WITH sums AS (
    SELECT w.city, channel_id, sum(weight * seconds) AS t, sum(if(seconds >= 60, weight, 0)) AS r
    FROM watched w JOIN channel c USING (channel_id)
    WHERE w.city IN (SELECT city FROM channel) AND coalesce(c.city, w.city) = w.city
    GROUP BY ALL
)
SELECT city, channel_id, u / (SELECT count(*) FROM panel_date) / 1000 AS universe_000, 100 * t / 86400 / u AS rtg_per,
       100 * t / sum(t) OVER (PARTITION BY city) AS share_per, 100 * r / u AS av_reach_per
FROM sums JOIN (SELECT city, sum(weight) AS u FROM panel_day GROUP BY ALL) USING (city)
