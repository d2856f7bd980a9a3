WITH visitor AS (
    SELECT holding, resp_id, w, count(*) AS n, count(DISTINCT research_date) AS active
    FROM media WHERE kind = 'product' AND holding IS NOT NULL GROUP BY ALL
),
period_visitor AS (
    SELECT DISTINCT holding, grain, period_start, resp_id, weight
    FROM media JOIN period USING (research_date) JOIN period_person USING (grain, period_start, resp_id)
),
mean AS (
    SELECT a.holding AS holding_a, b.holding AS holding_b, sum(a.weight / periods) FILTER (grain = 'week') AS weekly,
           sum(a.weight / periods) FILTER (grain = 'month') AS monthly
    FROM period_visitor a JOIN period_visitor b USING (grain, period_start, resp_id)
    JOIN (SELECT grain, count(DISTINCT period_start) AS periods FROM period GROUP BY ALL) USING (grain)
    GROUP BY ALL
),
whole AS (
    SELECT a.holding AS holding_a, b.holding AS holding_b, count(*) FILTER (a.w > 0) AS sample_n,
           sum(a.w) / 1000 AS reach_000,
           sum(a.w * a.n) / 1000 AS ots_000, sum(a.w * a.active) / nullif(sum(a.w), 0) AS days_reached
    FROM visitor a JOIN visitor b USING (resp_id) GROUP BY ALL
)
SELECT whole.*, coalesce(weekly, 0) / 1000 AS awr_000, coalesce(monthly, 0) / 1000 AS amr_000
FROM whole LEFT JOIN mean USING (holding_a, holding_b)
