WITH session AS (
    SELECT DISTINCT resp_id, research_date, channel_id, start_s, end_s FROM tv_viewing WHERE end_s > start_s
),
run AS (
    -- Adjoining pieces have the same amount of unviewed time before them.
    SELECT resp_id, research_date, channel_id, unviewed, min(start_s) AS start_s, max(end_s) AS end_s
    FROM (SELECT *, end_s - sum(end_s - start_s) OVER (PARTITION BY resp_id, research_date, channel_id ORDER BY start_s)
                        AS unviewed
          FROM covered WHERE set_name = 'ALL')
    GROUP BY ALL
)
SELECT resp_id, research_date, channel_id, r.start_s, r.end_s, count(*) AS sessions
FROM run r JOIN session s USING (resp_id, research_date, channel_id)
WHERE s.start_s BETWEEN r.start_s AND r.end_s
GROUP BY ALL
