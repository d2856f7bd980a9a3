WITH prime AS (
    SELECT resp_id, n, weight, channel_id, sum(least(end_s, 23 * 3600) - greatest(start_s, 19 * 3600)) AS seconds
    FROM viewing JOIN panel_date USING (research_date)
    WHERE start_s < 23 * 3600 AND end_s > 19 * 3600 GROUP BY ALL
),
candidate AS (
    SELECT resp_id FROM panel_day JOIN panel_date USING (research_date) WHERE n = 1 AND age BETWEEN 14 AND 44
),
viewer AS (
    SELECT resp_id, channel_id AS seed_channel_id, 'VIEWERS' AS label
    FROM prime JOIN candidate USING (resp_id) WHERE n <= 7 GROUP BY ALL HAVING sum(seconds) >= 60
),
saved AS (
    SELECT seed_channel_id, coalesce(label, 'NON_VIEWERS') AS cohort, resp_id,
           count(*) OVER (PARTITION BY seed_channel_id, label) AS members
    FROM candidate JOIN (SELECT DISTINCT seed_channel_id FROM viewer) ON true
    LEFT JOIN viewer USING (resp_id, seed_channel_id)
),
size AS (
    SELECT seed_channel_id, cohort, sum(weight) AS u
    FROM saved JOIN panel_day USING (resp_id) JOIN panel_date USING (research_date) WHERE n > 7 GROUP BY ALL
)
SELECT seed_channel_id, cohort, channel_id, members, 100 * sum(weight) / max(u) AS av_reach_per
FROM saved JOIN prime USING (resp_id) JOIN size USING (seed_channel_id, cohort)
WHERE n > 7 AND seconds >= 60
GROUP BY ALL
