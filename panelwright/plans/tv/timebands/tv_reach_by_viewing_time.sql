WITH stretch AS (
    SELECT resp_id, channel_id, sum(seconds) AS seconds
    FROM (
        SELECT *, end_s - sum(seconds) OVER (PARTITION BY resp_id, research_date, channel_id ORDER BY start_s) AS idle
        FROM viewing
    )
    GROUP BY resp_id, research_date, channel_id, idle
),
timed AS (
    SELECT resp_id, channel_id, unnest(['NONCONSECUTIVE', 'CONSECUTIVE']) AS viewing_type,
           unnest([sum(seconds), max(seconds)]) AS time_s
    FROM stretch GROUP BY resp_id, ROLLUP (channel_id)
),
aged AS (
    SELECT resp_id, weight, name AS audience, sum(weight) OVER (PARTITION BY name) AS size
    FROM base JOIN (
        VALUES ('ALL', 0, 999), ('A18_PLUS', 18, 999), ('A18_64', 18, 64), ('A35_55', 35, 55), ('A14_59', 14, 59)
    ) ages (name, youngest, oldest) ON age BETWEEN youngest AND oldest
)
SELECT channel_id, audience, viewing_type, if(time_s < 600, 'MIN_5_9', 'MIN_10_PLUS') AS band,
       count(*) AS sample_n, sum(weight) / 1000 AS reach_000, 100 * sum(weight) / max(size) AS reach_per
FROM timed JOIN aged USING (resp_id)
WHERE time_s >= 300
GROUP BY ALL
