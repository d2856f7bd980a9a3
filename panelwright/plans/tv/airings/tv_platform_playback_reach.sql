WITH scenario AS (
    SELECT *
    FROM (VALUES ('TV', 1, 1), ('DESKTOP', 2, 2), ('MOBILE', 3, 3), ('ONLINE', 2, 3), ('ALL', 0, 99))
        p (platform_set, first_platform, last_platform)
    JOIN (VALUES ('SAME_DAY', 0, 1), ('DAYS_2_7', 2, 7), ('CONSOLIDATED', 0, 99))
        d (playback_set, soonest, latest) ON true
),
second_seen AS (
    SELECT resp_id, airing_id, length, platform, playback,
           unnest(range(greatest(a.start_s, v.start_s), least(a.end_s, v.end_s))) AS moment
    FROM airing a JOIN tv_viewing v USING (research_date, channel_id) JOIN panel_day USING (resp_id, research_date)
    WHERE kind = 'program' AND genre = 'SPORT' AND v.end_s IS NOT NULL
),
viewer AS (
    SELECT DISTINCT platform_set, playback_set, resp_id
    FROM second_seen
    JOIN scenario ON platform BETWEEN first_platform AND last_platform AND playback BETWEEN soonest AND latest
    GROUP BY platform_set, playback_set, resp_id, airing_id, length
    HAVING count(DISTINCT moment) >= least(60, length)
)
SELECT platform_set, playback_set, unnest(['reach_000', 'reach_per']) AS statistic,
       coalesce(sum(weight), 0) * unnest([0.001, 100 / (SELECT sum(weight) FROM base)]) AS figure
FROM scenario LEFT JOIN viewer USING (platform_set, playback_set) LEFT JOIN base USING (resp_id)
GROUP BY platform_set, playback_set
