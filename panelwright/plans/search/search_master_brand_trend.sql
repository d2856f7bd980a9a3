WITH monthly AS (
    SELECT category, master_brand_id, search_month, sum(weight) / 1000 AS qcnt_000,
           count(DISTINCT brand_id) AS versions, list_sort(list(DISTINCT brand)) AS brands
    FROM searched WHERE master_brand_id IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.qcnt_000 AS previous_qcnt_000
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.master_brand_id = m.master_brand_id
    AND p.search_month = m.search_month - INTERVAL 1 MONTH
