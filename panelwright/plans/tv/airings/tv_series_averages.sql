SELECT channel_id, program_id, count(*) AS quantity, avg(length) AS duration_avg,
       sum(rating * length) / sum(length) FILTER (rating IS NOT NULL) AS rtg_per_avg,
       sum(share * length) / sum(length) FILTER (share IS NOT NULL) AS share_avg
FROM rated
WHERE audience = 'ADULTS' AND kind = 'program' AND genre = 'SERIES' AND length >= 300
  AND start_s BETWEEN 67500 AND 72900 AND program_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 4
