WITH person AS (
    SELECT day_hour, resource_name, resp_id, w, sum(own) AS own
    FROM (SELECT DISTINCT hour(ts)::INTEGER AS day_hour, resource_name, resp_id, w, research_date, own
          FROM site_or_internet)
    GROUP BY ALL
)
SELECT day_hour, resource_name, sum(w) / 1000 AS reach_000, sum(own) / max(dates) / 1000 AS adr_000,
       100 * sum(own) / max(person_days) AS adr_per
FROM person JOIN size ON true
GROUP BY ALL
