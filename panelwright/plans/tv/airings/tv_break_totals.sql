WITH cumulative AS (
    SELECT channel_id, distribution, audience, sum(member_weight) AS reach
    FROM (SELECT DISTINCT channel_id, distribution, resp_id
          FROM contact JOIN airing USING (airing_id) WHERE kind = 'break')
    JOIN base_member USING (resp_id) GROUP BY ALL
)
SELECT r.channel_id, r.distribution, r.audience, count(*) AS quantity, sum(coalesce(rating, 0)) AS rtg_per_sum,
       sum(reached) / 1000 AS ots_000, avg(reached) / 1000 AS av_reach_000,
       coalesce(max(reach), 0) / 1000 AS cum_reach_000
FROM rated r
LEFT JOIN cumulative c
    ON c.channel_id = r.channel_id AND c.audience = r.audience AND c.distribution IS NOT DISTINCT FROM r.distribution
WHERE kind = 'break' AND r.audience IN ('ALL', 'ADULTS')
GROUP BY ALL
