WITH candidate AS (
    SELECT row_number() OVER (ORDER BY round(rating, 9) DESC, airing_id) AS position,
           airing_id, channel_id, program_id, title, rating AS rtg_per, share AS share_per
    FROM rated WHERE audience = 'A18_54' AND kind = 'program' AND length >= 300 AND genre <> 'OTHER' AND rating > 0
)
SELECT 'AIRINGS' AS chart, position::INTEGER AS place, * EXCLUDE (position) FROM candidate WHERE position <= 20
UNION ALL
SELECT 'UNIQUE', (row_number() OVER (ORDER BY position))::INTEGER AS place, * EXCLUDE (position)
FROM candidate WHERE position IN (SELECT min(position) FROM candidate GROUP BY channel_id, program_id)
QUALIFY place <= 100
