WITH stretch AS (
    -- Adjoining pieces have the same amount of unviewed time before them.
    SELECT resp_id, research_date, channel_id, weight, seconds,
           end_s - sum(seconds) OVER (PARTITION BY resp_id, research_date, channel_id ORDER BY start_s) AS unviewed
    FROM viewing
),
timed AS (
    SELECT research_date, channel_id, weight, unnest(['NONCONSECUTIVE', 'CONSECUTIVE']) AS viewing_type,
           unnest([sum(run), max(run)]) AS seconds
    FROM (SELECT resp_id, research_date, channel_id, weight, unviewed, sum(seconds) AS run FROM stretch GROUP BY ALL)
    GROUP BY resp_id, research_date, channel_id, weight
)
SELECT research_date, channel_id, viewing_type, band, count(*) AS sample_n, sum(weight) / 1000 AS reach_000,
       100 * sum(weight) / max(u) AS reach_per
FROM timed
JOIN (VALUES ('MIN_5_9', 300, 599), ('MIN_10_PLUS', 600, 86400), ('PCT_10_PLUS', 8640, 86400)) b (band, low, high)
    ON seconds BETWEEN low AND high
JOIN (SELECT research_date, sum(weight) AS u FROM panel_day GROUP BY ALL) USING (research_date)
GROUP BY ALL
