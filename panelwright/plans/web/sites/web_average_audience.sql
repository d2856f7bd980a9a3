SELECT grain, resource_name, sum(weight) / max(periods) / 1000 AS av_reach_000,
       100 * sum(weight) / max(u) AS av_reach_per,
       sum(weight * n) / max(periods) / 1000 AS av_ots_000, weighted_avg(n, weight) AS av_frequency,
       weighted_avg(active, weight) AS av_days
FROM (SELECT grain, period_start, resource_name, resp_id, count(*) AS n, count(DISTINCT research_date) AS active
      FROM site JOIN period USING (research_date) GROUP BY ALL)
JOIN period_person USING (grain, period_start, resp_id)
JOIN (SELECT grain, sum(weight) AS u FROM period_person GROUP BY ALL) USING (grain)
JOIN (SELECT grain, count(DISTINCT period_start) AS periods FROM period GROUP BY ALL) USING (grain)
GROUP BY ALL
