WITH hourly AS (
    SELECT resp_id, research_date, tv_hour, channel_id,
           sum(least(end_s, tv_hour * 3600 + 3600) - greatest(start_s, tv_hour * 3600)) AS seconds
    FROM (SELECT *, unnest(generate_series(start_s // 3600, (end_s - 1) // 3600))::INTEGER AS tv_hour FROM viewing)
    GROUP BY resp_id, research_date, tv_hour, ROLLUP (channel_id)
),
sums AS (
    SELECT audience, tv_hour, channel_id, sum(member_weight * seconds) AS t,
           sum(if(seconds >= 60, member_weight, 0)) AS r
    FROM hourly JOIN member USING (resp_id, research_date) WHERE audience IN ('ALL', 'A25_49') GROUP BY ALL
)
SELECT audience, tv_hour, channel_id, 100 * t / 3600 / u AS rtg_per,
       100 * t / max(t) OVER (PARTITION BY audience, tv_hour) AS share_per, 100 * r / u AS av_reach_per
FROM sums JOIN (SELECT audience, sum(member_weight) AS u FROM member GROUP BY ALL) USING (audience)
