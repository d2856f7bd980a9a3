SELECT object_id::VARCHAR AS ad_id, nullif(agency, '') AS agency, nullif(brand, '') AS brand,
       nullif(campaign, '') AS campaign, nullif(object_name, '') AS ad_name
FROM media_catalog WHERE kind = 'ad'
