WITH visit AS (
    SELECT DISTINCT hour_group, resource_name, resp_id, research_date, own, w
    FROM site_or_internet
    JOIN (VALUES ('NIGHT', 1, 6), ('DAYTIME', 6, 23), ('LUNCH', 13, 13), ('ALL_DAY', 0, 23))
        hours (hour_group, first_hour, last_hour) ON hour(ts) BETWEEN first_hour AND last_hour
)
SELECT hour_group, resource_name, sum(w) / 1000 AS reach_000, 100 * sum(w) / max(population) AS reach_per,
       sum(own) / max(dates) / 1000 AS adr_000
FROM (SELECT hour_group, resource_name, resp_id, w, sum(own) AS own FROM visit GROUP BY ALL), size
GROUP BY ALL
