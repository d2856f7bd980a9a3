WITH dated AS (
    SELECT research_date, date_trunc('month', research_date)::DATE AS research_month,
           quantile_disc(research_date, 0.5) OVER (PARTITION BY research_month) AS month_base,
           quantile_disc(research_date, 0.5) OVER (PARTITION BY research_month, date_trunc('week', research_date))
               AS week_base
    FROM panel_date
),
adult AS (
    SELECT resp_id, research_date, weight AS w, if(sex = 2 AND age BETWEEN 25 AND 54, weight, 0) AS target
    FROM panel_day WHERE age >= 18
),
prime AS (
    SELECT resp_id, channel_id, dated.*, least(end_s, 23 * 3600) - greatest(start_s, 19 * 3600) AS seconds
    FROM viewing JOIN dated USING (research_date) WHERE start_s < 23 * 3600 AND end_s > 19 * 3600
),
person AS (
    SELECT 'day' AS grain, research_month, channel_id, resp_id, research_date, sum(seconds) AS seconds FROM prime
    GROUP BY ALL
    UNION ALL SELECT 'week', research_month, channel_id, resp_id, week_base, sum(seconds) FROM prime GROUP BY ALL
    UNION ALL SELECT 'month', research_month, channel_id, resp_id, month_base, sum(seconds) FROM prime GROUP BY ALL
),
sums AS (
    SELECT research_month, channel_id, sum(if(grain = 'day', target * seconds, 0)) AS t,
           sum(if(grain = 'day', w * seconds, 0)) AS base_t,
           sum(if(grain = 'week' AND seconds >= 60, target, 0)) AS weekly,
           sum(if(grain = 'month' AND seconds >= 60, target, 0)) AS monthly,
           count(*) FILTER (grain = 'month' AND seconds >= 60 AND target > 0) AS sample_n,
           if(sample_n >= 5, 100, NULL) AS shown
    FROM person JOIN adult USING (resp_id, research_date) GROUP BY research_month, channel_id
),
size AS (
    SELECT research_month, sum(target) AS u, sum(w) AS base_u, sum(target) FILTER (research_date = week_base) AS week_u,
           sum(target) FILTER (research_date = month_base) AS month_u
    FROM adult JOIN dated USING (research_date) GROUP BY ALL
)
SELECT 'prime_time_women' AS request, research_month, channel_id, shown * t / 14400 / u AS rtg_per,
       shown * t / sum(t) OVER (PARTITION BY research_month) AS share_per,
       shown * (t / u) / (base_t / base_u) AS affinity,
       shown * t / base_t AS sat_per, shown * weekly / week_u AS av_weekly_reach_per,
       shown * monthly / month_u AS reach_per,
       sample_n, sample_n < 5 AS suppressed
FROM sums JOIN size USING (research_month)
