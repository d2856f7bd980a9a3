WITH overlap AS (
    SELECT airing_id, set_name, weight * (least(a.end_s, v.end_s) - greatest(a.start_s, v.start_s)) AS t
    FROM airing a JOIN set_viewing v USING (research_date, channel_id)
    WHERE kind = 'break' AND a.start_s < v.end_s AND v.start_s < a.end_s AND age BETWEEN 14 AND 44
)
SELECT s.airing_id,
       sum(if(set_name = 'LIVE', t, 0) * scale) AS live_per,
       sum(if(set_name = 'LATER', t, 0) * scale) AS later_same_day_per,
       sum(if(set_name = 'SAME_DAY', t, 0) * scale) AS same_day_per,
       sum(if(set_name = 'DAYS_2_7', t, 0) * scale) AS days_2_7_per,
       sum(if(set_name = 'DAYS_2_28', t, 0) * scale) AS days_2_28_per,
       sum(if(set_name = 'ALL', t, 0) * scale) AS consolidated_per
FROM spot s
JOIN (SELECT airing_id, 100 / length / population AS scale FROM rated WHERE audience = 'A14_44') b
    ON b.airing_id = s.break_airing_id
LEFT JOIN overlap o ON o.airing_id = b.airing_id
WHERE s.distribution IN ('N', 'O')
GROUP BY ALL
