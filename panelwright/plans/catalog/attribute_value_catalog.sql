WITH wide AS (
    SELECT 'panel_day' AS dataset, day_type, sex, age, education, income_group, region, city FROM panel_day
    UNION ALL BY NAME
    SELECT 'tv_viewing' AS dataset, location_code, platform, playback FROM tv_viewing
    UNION ALL BY NAME
    SELECT 'tv_airing' AS dataset, program_id, title, genre, break_content, distribution, pricing, issue_status,
           duration_rule, expected_s
    FROM tv_airing
    UNION ALL BY NAME
    SELECT 'tv_airing' AS dataset, unnest(products, recursive := true) FROM tv_airing
    UNION ALL BY NAME
    SELECT 'web_contact' AS dataset, usetype, tag_name, partner, area_type, country, province, city, device
    FROM web_contact
)
SELECT dataset, attribute, attribute_value, count(*) AS row_count
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM wide) ON COLUMNS(* EXCLUDE (dataset))
      INTO NAME attribute VALUE attribute_value)
GROUP BY ALL
