WITH raw AS (
    SELECT DISTINCT contact_id, ts::DATE AS contact_date, app_code,
           if(contains(url, '://'), substr(url, strpos(url, '://') + 3), NULL) AS rest,
           lower(regexp_split_to_array(rest, '[/?#:]')[1]) AS host,
           regexp_extract(regexp_split_to_array(rest, '[?#]')[1], '(?s)/.*') AS path
    FROM web_contact WHERE side = 'media' AND object_id IS NULL
),
rule AS (SELECT object_id, unnest(rules, recursive := true) FROM media_catalog WHERE kind = 'product')
SELECT contact_id, c.host, first(object_id ORDER BY priority NULLS LAST, object_id) AS object_id,
       count(DISTINCT object_id) AS candidates
FROM raw c
LEFT JOIN rule r ON coalesce(contact_date >= date_from, true) AND coalesce(contact_date <= date_to, true)
    AND (c.app_code = r.app_code OR (
        (c.host = r.host OR ends_with(c.host, '.' || r.host))
        AND (path_pattern IS NULL OR try(regexp_matches(path, path_pattern)))))
GROUP BY contact_id, c.host
