WITH seed AS (
    SELECT *, sum(w) OVER (PARTITION BY audience) AS seed_weight
    FROM (SELECT DISTINCT resp_id, w FROM media WHERE list_contains(themes, 'auctions')) JOIN by_sex USING (resp_id)
)
SELECT resource_name, audience, count(*) AS sample_n, sum(w) / 1000 AS reach_000,
       100 * sum(w) / max(audience_weight) AS reach_per, 100 * sum(w) / max(seed_weight) AS seed_per
FROM (SELECT DISTINCT resource_name, resp_id FROM site) JOIN seed USING (resp_id)
GROUP BY ALL
