WITH week AS (
    SELECT date_trunc('week', research_date)::DATE AS week_start, quantile_disc(research_date, 0.5) AS middle,
           row_number() OVER (ORDER BY min(research_date)) AS week_no
    FROM panel_date GROUP BY 1
),
viewer AS (
    SELECT channel_id, week_no, resp_id
    FROM watched JOIN week ON date_trunc('week', research_date) = week_start
    GROUP BY ALL HAVING sum(seconds) >= 60
),
compared AS (
    SELECT channel_id, week_no, resp_id, bool_or(NOT is_now) AS was, bool_or(is_now) AS is_now
    FROM (SELECT *, true AS is_now FROM viewer UNION ALL SELECT channel_id, week_no + 1, resp_id, false FROM viewer)
    GROUP BY ALL
),
placed AS (
    SELECT channel_id, week_no, resp_id, unnest([
        'EITHER',
        CASE WHEN NOT is_now THEN 'LOST' WHEN was THEN 'KEPT' ELSE 'GAINED' END,
        CASE WHEN NOT is_now AND watches THEN 'SWITCHED' END
    ]) AS segment
    FROM compared LEFT JOIN (SELECT DISTINCT week_no, resp_id, true AS watches FROM viewer) USING (week_no, resp_id)
),
cell AS (
    SELECT *, unnest(['EITHER', 'KEPT', 'GAINED', 'LOST', 'SWITCHED']) AS segment
    FROM (SELECT DISTINCT channel_id FROM viewer), week WHERE week_no > 1
)
SELECT channel_id, week_start, segment, count(placed.resp_id) AS members, coalesce(sum(weight), 0) / 1000 AS universe_000
FROM cell LEFT JOIN placed USING (channel_id, week_no, segment)
LEFT JOIN panel_day p ON p.resp_id = placed.resp_id AND p.research_date = middle
GROUP BY ALL
