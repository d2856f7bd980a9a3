WITH edge AS (
    SELECT resp_id, research_date, channel_id, received_on <= research_date + 1 AS is_overnight,
           unnest([start_s, end_s]) AS moment, unnest([1, -1]) AS opens
    FROM tv_viewing WHERE end_s > start_s AND channel_id IS NOT NULL
),
stretch AS (
    SELECT resp_id, research_date, channel_id, lead(moment) OVER clock - moment AS seconds,
           sum(opens) OVER clock > 0 AS seen, sum(if(is_overnight, opens, 0)) OVER clock > 0 AS seen_overnight
    FROM edge WINDOW clock AS (PARTITION BY resp_id, research_date, channel_id ORDER BY moment)
)
SELECT research_date, channel_id, sum(weight * total) / 86400 / 1000 AS rtg_000,
       sum(weight * overnight) / 86400 / 1000 AS overnight_rtg_000, sum(if(total >= 60, weight, 0)) / 1000 AS reach_000
FROM (SELECT resp_id, research_date, channel_id, sum(seconds) AS total, sum(if(seen_overnight, seconds, 0)) AS overnight
      FROM stretch WHERE seen GROUP BY ALL)
JOIN panel_day USING (resp_id, research_date)
GROUP BY ALL
