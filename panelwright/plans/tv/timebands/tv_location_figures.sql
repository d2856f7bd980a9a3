WITH sums AS (
    SELECT date_trunc('month', research_date)::DATE AS research_month, set_name AS place, channel_id,
           sum(weight * seconds) AS t
    FROM set_viewing
    WHERE set_name IN ('HOME', 'COUNTRY_HOUSE', 'OUT_OF_HOME', 'ALL') AND age BETWEEN 14 AND 44
      AND channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT research_month, place, channel_id,
       t / 86400 / 1000 / (SELECT count(*) FROM panel_date WHERE date_trunc('month', research_date) = research_month)
           AS rtg_000,
       100 * t / sum(t) OVER (PARTITION BY research_month, place) AS share_per
FROM sums
