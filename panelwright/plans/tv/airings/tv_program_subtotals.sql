SELECT CASE grouping(genre, program_id, airing_id) WHEN 0 THEN 'airing' WHEN 1 THEN 'program' WHEN 3 THEN 'genre'
            ELSE 'total' END AS row_level,
       genre, program_id, airing_id, count(*) AS quantity, sum(rating) AS rtg_per_sum,
       sum(share * length) / sum(length) FILTER (share IS NOT NULL) AS share_avg
FROM rated WHERE audience = 'A14_44' AND kind = 'program'
GROUP BY ROLLUP (genre, program_id, airing_id)
