WITH person AS (
    SELECT resource_name, resp_id, w, sum(n) AS n, sum(own) AS own
    FROM (SELECT resource_name, resp_id, w, research_date, own, count(*) AS n FROM site_or_internet GROUP BY ALL)
    GROUP BY ALL
)
SELECT resource_name, sum(w) / 1000 AS reach_000, 100 * sum(w) / max(population) AS reach_per,
       count(*) FILTER (w > 0) AS sample_n, sum(w * n) / 1000 AS ots_000, sum(w * n) / nullif(sum(w), 0) AS frequency,
       100 * sum(w * n) / max(population) AS grp, sum(own) / max(dates) / 1000 AS adr_000,
       100 * sum(own) / max(person_days) AS adr_per
FROM person JOIN size ON true
GROUP BY ALL
