SELECT grain, period_start, resource_name, sum(weight) / 1000 AS reach_000, 100 * sum(weight) / max(u) AS reach_per,
       sum(weight * n) / 1000 AS ots_000
FROM (SELECT grain, period_start, resource_name, resp_id, count(*) AS n
      FROM site JOIN period USING (research_date) GROUP BY ALL)
JOIN period_person USING (grain, period_start, resp_id)
JOIN (SELECT grain, period_start, sum(weight) AS u FROM period_person GROUP BY ALL) USING (grain, period_start)
GROUP BY ALL
