WITH sliced AS (
    SELECT resp_id, research_date, weight AS w,
           unnest(['day', 'week', 'month', 'quarter', 'year', 'weekday', 'day_type', 'whole']) AS grain,
           unnest([strftime(date_trunc(part, research_date), '%Y-%m-%d')
                   FOR part IN ['day', 'week', 'month', 'quarter', 'year']]
                  || [isodow(research_date)::VARCHAR, day_type, 'ALL']) AS period_label
    FROM panel_day
),
sums AS (
    SELECT grain, period_label, channel_id, sum(w * seconds) AS t, sum(if(seconds >= 60, w, 0)) AS r
    FROM watched JOIN sliced USING (resp_id, research_date) GROUP BY ALL
)
SELECT grain, period_label, channel_id, 100 * t / 86400 / u AS rtg_per,
       100 * t / sum(t) OVER (PARTITION BY grain, period_label) AS share_per, 100 * r / u AS av_reach_per,
       t / 60 / nullif(r, 0) AS atv_reach
FROM sums JOIN (SELECT grain, period_label, sum(w) AS u FROM sliced GROUP BY ALL) USING (grain, period_label)
