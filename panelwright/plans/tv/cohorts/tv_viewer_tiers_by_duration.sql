SELECT resp_id, viewed_s, (sum(viewed_s) OVER (ORDER BY viewed_s, resp_id))::BIGINT AS running_s,
       ceil(5 * running_s / sum(viewed_s) OVER ())::INTEGER AS tier
FROM (SELECT resp_id, sum(seconds)::BIGINT AS viewed_s FROM viewing GROUP BY ALL)
WHERE viewed_s >= 60
