WITH buyer AS (
    SELECT c.channel_id, resp_id, research_date,
           weight / sum(weight) OVER (PARTITION BY channel_id, research_date) AS part
    FROM channel c
    JOIN panel_day p ON p.sex = coalesce(c.buying_audience.sex, p.sex)
        AND p.age BETWEEN coalesce(c.buying_audience.age_from, 0) AND coalesce(c.buying_audience.age_to, 999)
),
sold AS (
    SELECT airing_id AS break_airing_id, sum(points) FILTER (set_name = 'ALL') AS anywhere,
           sum(points) FILTER (set_name = 'OUT_OF_HOME') AS away
    FROM (SELECT airing_id, set_name,
                 100 * part * (least(a.end_s, v.end_s) - greatest(a.start_s, v.start_s)) / length AS points
          FROM airing a JOIN set_viewing v USING (research_date, channel_id)
          JOIN buyer USING (channel_id, resp_id, research_date)
          WHERE kind = 'break' AND a.start_s < v.end_s AND v.start_s < a.end_s)
    GROUP BY ALL
)
SELECT s.channel_id, date_trunc('month', s.research_date)::DATE AS research_month, count(*) AS quantity,
       sum(factor * coalesce(anywhere, 0)) AS sales_grp, sum(factor * coalesce(away, 0)) AS out_of_home_grp,
       sum(factor * coalesce(rating, 0)) AS all_grp, 100 * all_grp / nullif(sales_grp, 0) AS sales_affinity
FROM spot s JOIN channel c USING (channel_id) LEFT JOIN sold USING (break_airing_id)
JOIN rated b ON b.airing_id = s.break_airing_id AND b.audience = 'ALL'
WHERE s.break_content = 'C' AND s.distribution IN ('N', 'O') AND c.buying_audience IS NOT NULL
GROUP BY 1, 2
