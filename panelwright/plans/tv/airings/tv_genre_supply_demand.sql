SELECT channel_id, genre,
       round(100 * demand / nullif(sum(demand) OVER (PARTITION BY channel_id), 0) + 1e-10, 2) AS demand_per,
       round(100 * supply / sum(supply) OVER (PARTITION BY channel_id) + 1e-10, 2) AS supply_per
FROM (
    SELECT channel_id, genre, sum(coalesce(viewed / population, 0)) AS demand, sum(length) AS supply
    FROM rated WHERE audience = 'ALL' AND kind = 'program' GROUP BY genre, ROLLUP (channel_id)
)
