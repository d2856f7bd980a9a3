WITH resident AS (
    SELECT market, resp_id, research_date, weight, sum(weight) OVER (PARTITION BY market, research_date) AS population
    FROM (SELECT *, unnest(['NATIONAL', city]) AS market FROM panel_day)
    WHERE market = 'NATIONAL' OR market IN (SELECT city FROM channel)
),
candidate AS (
    SELECT market, channel_id, airing_id, program_id, title,
           100 * sum(weight * own) / max(length * population) AS rtg_per
    FROM seen JOIN resident USING (resp_id, research_date) JOIN airing a USING (airing_id)
    LEFT JOIN channel c USING (channel_id)
    WHERE a.kind = 'program' AND length >= 300 AND own > 0
      AND (market = 'NATIONAL' OR (c.object_id IS NOT NULL AND coalesce(c.city, market) = market))
    GROUP BY ALL
),
best AS (
    SELECT * FROM candidate
    WINDOW airings AS (PARTITION BY market, channel_id, program_id ORDER BY round(rtg_per, 9) DESC, airing_id)
    QUALIFY row_number() OVER airings = 1
)
SELECT *, (row_number() OVER chart)::INTEGER AS place
FROM best
WINDOW chart AS (PARTITION BY market, channel_id ORDER BY round(rtg_per, 9) DESC, airing_id)
QUALIFY place <= 10
