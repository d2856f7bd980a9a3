WITH sums AS (
    SELECT channel_id, sum(weight * seconds) AS t, coalesce(sum(weight) FILTER (seconds >= 60), 0) AS r,
           (SELECT sum(weight) FROM panel_day WHERE age >= 18) AS u
    FROM watched WHERE age >= 18 GROUP BY channel_id
)
SELECT channel_id, object_name AS channel, t / 86400 / (SELECT count(*) FROM panel_date) / 1000 AS rtg_000,
       100 * t / 86400 / u AS rtg_per, 100 * t / sum(t) OVER () AS share_per, t / 60 AS taud, t / 60 / u AS atv,
       t / 60 / nullif(r, 0) AS atv_reach, 100 * r / u AS av_reach_per
FROM sums LEFT JOIN channel USING (channel_id)
