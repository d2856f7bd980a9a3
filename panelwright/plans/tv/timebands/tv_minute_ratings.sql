WITH sums AS (
    SELECT research_date, channel_id, m, sum(weight * (least(end_s, m * 60 + 60) - greatest(start_s, m * 60))) AS t
    FROM (SELECT *, unnest(generate_series(start_s // 60, (end_s - 1) // 60)) AS m FROM viewing)
    GROUP BY ALL
)
SELECT research_date, channel_id, (m // 60 * 10000 + m % 60 * 100)::INTEGER AS time_band, t / 60 / 1000 AS rtg_000,
       100 * t / 60 / u AS rtg_per, 100 * t / sum(t) OVER (PARTITION BY research_date, m) AS share_per
FROM sums JOIN (SELECT research_date, sum(weight) AS u FROM panel_day GROUP BY ALL) USING (research_date)
