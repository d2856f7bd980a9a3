WITH household AS (SELECT household_id, research_date, max(household_weight) AS weight FROM panel_day GROUP BY ALL),
base_household AS (SELECT household_id, max(household_weight) AS base_weight FROM base GROUP BY ALL),
stretch AS (
    SELECT household_id, research_date, channel_id, lead(moment) OVER clock - moment AS seconds
    FROM (SELECT *, unnest([start_s, end_s]) AS moment, unnest([1, -1]) AS opens FROM viewing)
    WINDOW clock AS (PARTITION BY household_id, research_date, channel_id ORDER BY moment)
    QUALIFY sum(opens) OVER clock > 0
),
total AS (
    SELECT household_id, channel_id, sum(seconds) AS seconds, sum(seconds * weight) AS viewed
    FROM stretch JOIN household USING (household_id, research_date) GROUP BY ALL
)
SELECT channel_id, coalesce(sum(base_weight) FILTER (seconds >= 60), 0) / 1000 AS reach_000,
       max(size) / 1000 AS universe_000, 100 * reach_000 / universe_000 AS reach_per, max(n) AS sample_n,
       100 * sum(viewed) / 86400 / (SELECT sum(weight) FROM household) AS rtg_per
FROM total LEFT JOIN base_household USING (household_id)
JOIN (SELECT sum(base_weight) AS size, count(*) AS n FROM base_household) ON true
GROUP BY channel_id
