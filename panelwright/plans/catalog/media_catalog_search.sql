SELECT kind, tree_level, match_name, count(*) AS objects,
       (row_number() OVER (PARTITION BY kind, tree_level ORDER BY match_name))::INTEGER AS place,
       ((place + 9) // 10)::INTEGER AS page_no
FROM (UNPIVOT media_catalog ON holding, resource_name, agency, brand, campaign, object_name
      INTO NAME tree_level VALUE match_name)
WHERE regexp_matches(upper(match_name), 'VREL|ВРЕЛ|100%')
GROUP BY kind, tree_level, match_name
