SELECT p.project_id, t.audience, coalesce(b.base_n, 0) AS sample_n,
       round(coalesce(b.base_weight, 0) + 1e-10, 1) AS universe,
       round(100 * coalesce(b.base_weight, 0) / everyone.base_weight + 1e-10, 1) AS target_per
FROM project p
JOIN (VALUES ('ALL'), ('F25_50'), ('M25_44'), ('URBAN_PARENTS')) t (audience) ON true
LEFT JOIN base b ON b.project_id = p.project_id AND b.audience = t.audience
LEFT JOIN base everyone ON everyone.project_id = p.project_id AND everyone.audience = 'ALL'
