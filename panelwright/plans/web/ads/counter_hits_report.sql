SELECT date_trunc('month', ts)::DATE AS hit_month, agency, brand, campaign, tag_name, partner, country, device,
       count(*) AS hits
FROM (SELECT DISTINCT * FROM web_contact) LEFT JOIN media_catalog USING (object_id)
WHERE side = 'ad' AND area_type IN ('campaign', 'network')
GROUP BY ALL
