SELECT airing_id,
       coalesce(list_sort(list_distinct([p.advertiser FOR p IN s.products])), []) AS advertisers,
       coalesce(list_sort(list_distinct([p.brand FOR p IN s.products])), []) AS brands,
       coalesce(list_sort(list_distinct([p.model FOR p IN s.products])), []) AS models,
       length AS duration_s, reached / 1000 AS reach_000, 100 * reached / population AS reach_per, cost_rub, cost_usd
FROM spot s JOIN rated USING (airing_id)
WHERE audience = 'ALL' AND s.distribution IN ('N', 'O')
