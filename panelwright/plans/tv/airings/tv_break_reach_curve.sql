WITH numbered AS (
    SELECT airing_id, row_number() OVER (ORDER BY research_date, start_s, airing_id) AS step, rating AS rtg_per
    FROM rated WHERE audience = 'A10_45' AND kind = 'break' AND break_content = 'C' AND distribution = 'N'
),
newcomers AS (
    SELECT step, sum(member_weight) AS weight
    FROM (SELECT resp_id, min(step) AS step FROM contact JOIN numbered USING (airing_id) GROUP BY ALL)
    JOIN base_member USING (resp_id) WHERE audience = 'A10_45' GROUP BY ALL
)
SELECT airing_id, step, rtg_per, sum(coalesce(weight, 0)) OVER (ORDER BY step) / 1000 AS cum_reach_000,
       100000 * cum_reach_000 / (SELECT sum(member_weight) FROM base_member WHERE audience = 'A10_45') AS cum_reach_per
FROM numbered LEFT JOIN newcomers USING (step)
