WITH stretch AS (
    -- Adjoining pieces have the same amount of unviewed time before them.
    SELECT *, end_s - sum(seconds) OVER (PARTITION BY resp_id, research_date, channel_id ORDER BY start_s) AS unviewed
    FROM viewing WHERE age >= 18
),
run AS (
    SELECT resp_id, airing_id, unviewed, sum(least(a.end_s, s.end_s) - greatest(a.start_s, s.start_s)) AS seconds
    FROM stretch s JOIN tv_airing a USING (research_date, channel_id)
    WHERE kind = 'program' AND genre = 'NEWS' AND a.start_s < s.end_s AND s.start_s < a.end_s
    GROUP BY ALL
)
SELECT resp_id, sum(seconds)::BIGINT AS viewed_s, (ntile(3) OVER (ORDER BY sum(seconds), resp_id))::INTEGER AS tier
FROM run GROUP BY resp_id HAVING max(seconds) >= 600
