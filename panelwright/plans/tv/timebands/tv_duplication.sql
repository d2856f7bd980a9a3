WITH daily AS (
    SELECT resp_id, research_date, weight, channel_id,
           sum(greatest(least(end_s, 18 * 3600) - greatest(start_s, 14 * 3600), 0)) AS a,
           sum(greatest(least(end_s, 23 * 3600) - greatest(start_s, 19 * 3600), 0)) AS b
    FROM viewing GROUP BY ALL
),
unit AS (
    SELECT resp_id, research_date::VARCHAR AS period, channel_id, a, b, weight AS day_weight, 0 AS base_weight
    FROM daily
    UNION ALL
    SELECT resp_id, 'whole', channel_id, sum(a), sum(b), 0, base.weight FROM daily JOIN base USING (resp_id)
    GROUP BY ALL
),
side_a AS (
    SELECT channel_id AS channel_a, sum(if(a >= 60, day_weight, 0)) AS a_day, sum(if(a >= 60, base_weight, 0)) AS a_base
    FROM unit WHERE a > 0 GROUP BY ALL
),
both_sides AS (
    SELECT x.channel_id AS channel_a, y.channel_id AS channel_b, sum(x.day_weight) AS d, sum(x.base_weight) AS c
    FROM unit x JOIN unit y USING (resp_id, period) WHERE x.a >= 60 AND y.b >= 60 GROUP BY ALL
)
SELECT channel_a, channel_b, coalesce(c, 0) / 1000 AS cum_dupl_000,
       100 * coalesce(c, 0) / nullif(a_base, 0) AS cum_dupl_per,
       coalesce(d, 0) / 1000 / (SELECT count(*) FROM panel_date) AS av_dupl_000,
       100 * coalesce(d, 0) / nullif(a_day, 0) AS av_dupl_per
FROM side_a JOIN (SELECT DISTINCT channel_id AS channel_b FROM daily WHERE b > 0) ON true
LEFT JOIN both_sides USING (channel_a, channel_b)
