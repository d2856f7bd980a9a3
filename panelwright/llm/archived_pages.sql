SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
FROM (
    SELECT *, strlen(payload) >= 100 AND row_number() OVER copies > 1 AS is_revisit,
           first_value(page_id) OVER copies AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
