SELECT airing_id, title, viewed / length / 1000 AS rtg_000, rating AS rtg_per,
       100 * any_viewed / length / population AS ttv_rtg_per, share AS share_per, reached / 1000 AS reach_000,
       viewed / nullif(reached, 0) / 60 AS atv_reach, 100 * viewed / nullif(reached, 0) / length AS fidelity
FROM rated WHERE audience = 'ALL' AND kind = 'program' AND length >= 300
