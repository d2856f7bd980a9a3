WITH evening AS (
    SELECT resp_id, n, weight, channel_id, least(end_s, 23 * 3600) - greatest(start_s, 21 * 3600) AS seconds
    FROM viewing JOIN panel_date USING (research_date)
    WHERE start_s < 23 * 3600 AND end_s > 21 * 3600 AND age >= 18
),
tiered AS (
    SELECT channel_id AS seed_channel_id, resp_id,
           (ntile(3) OVER (PARTITION BY channel_id ORDER BY sum(seconds), resp_id))::INTEGER AS tier
    FROM evening WHERE n <= 4 GROUP BY channel_id, resp_id HAVING sum(seconds) >= 60
)
SELECT seed_channel_id, tier, channel_id, members,
       100 * sum(weight * seconds) / sum(sum(weight * seconds)) OVER (PARTITION BY seed_channel_id, tier) AS share_per
FROM (SELECT *, count(*) OVER (PARTITION BY seed_channel_id, tier) AS members FROM tiered)
JOIN evening USING (resp_id)
WHERE n > 4
GROUP BY seed_channel_id, tier, channel_id, members
