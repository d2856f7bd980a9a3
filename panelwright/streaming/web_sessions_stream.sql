WITH page_view AS (
    SELECT DISTINCT contact_id, resp_id, resource_name, ts, greatest(coalesce(duration_s, 0), 0) AS seconds
    FROM web_contact JOIN media_catalog USING (object_id)
    WHERE side = 'media' AND resp_id IS NOT NULL AND resource_name IS NOT NULL AND received_at <= ts + INTERVAL 10 DAY
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY resp_id, resource_name, ts::DATE ORDER BY ts) AS session_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY resp_id, resource_name, ts::DATE ORDER BY ts) AS pause
          FROM page_view)
)
SELECT resp_id, resource_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS contacts,
       sum(seconds)::BIGINT AS duration_s
FROM numbered
GROUP BY resp_id, resource_name, ts::DATE, session_no
