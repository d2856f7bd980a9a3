SELECT s.airing_id, own.audience, own.rating AS rtg_per, b.rating AS break_rtg_per, p.rating AS program_rtg_per,
       own.rating * factor AS stand_rtg_per, 100 * own.rating / nullif(everyone.rating, 0) AS affinity
FROM spot s
JOIN rated own ON own.airing_id = s.airing_id AND own.audience IN ('W25_54', 'A18_64', 'M25_45_BC')
JOIN rated everyone ON everyone.airing_id = s.airing_id AND everyone.audience = 'ALL'
LEFT JOIN rated b ON b.airing_id = s.break_airing_id AND b.audience = own.audience
LEFT JOIN rated p ON p.airing_id = s.program_airing_id AND p.audience = own.audience
WHERE s.issue_status = 'R'
