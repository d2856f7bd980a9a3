WITH daily AS (
    SELECT total_type, resp_id, research_date, sum(seconds) AS seconds
    FROM (
        SELECT resp_id, research_date, seconds,
               unnest(['TV_SET', if(channel_id IS NULL, NULL, 'CHANNELS'), if(is_thematic, 'THEMATIC', NULL)])
                   AS total_type
        FROM set_viewing LEFT JOIN channel USING (channel_id) WHERE set_name = 'ALL'
    ) GROUP BY ALL
),
sums AS (
    SELECT total_type, audience, sum(member_weight * seconds) AS t, sum(member_weight) FILTER (seconds >= 60) AS r
    FROM daily JOIN member USING (resp_id, research_date) GROUP BY ALL
),
cumulative AS (
    SELECT total_type, audience, sum(member_weight) AS reach
    FROM (SELECT total_type, resp_id FROM daily GROUP BY ALL HAVING sum(seconds) >= 60)
    JOIN base_member USING (resp_id) GROUP BY ALL
)
SELECT total_type, audience, coalesce(u, 0) / (SELECT count(*) FROM panel_date) / 1000 AS universe_000,
       100 * coalesce(t, 0) / 86400 / u AS rtg_per, coalesce(t, 0) / 60 / u AS atv,
       100 * coalesce(r, 0) / u AS av_reach_per, 100 * coalesce(reach, 0) / base_weight AS reach_per
FROM (SELECT total_type, unnest(['ALL', 'MEN', 'WOMEN']) AS audience
      FROM (SELECT unnest(['CHANNELS', 'THEMATIC', 'TV_SET']) AS total_type))
LEFT JOIN sums USING (total_type, audience)
LEFT JOIN cumulative USING (total_type, audience)
LEFT JOIN (SELECT audience, sum(member_weight) AS u FROM member GROUP BY ALL) USING (audience)
LEFT JOIN (SELECT audience, sum(member_weight) AS base_weight FROM base_member GROUP BY ALL) USING (audience)
