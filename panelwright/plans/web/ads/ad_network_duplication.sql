WITH met AS (
    SELECT *, sum(w) OVER (PARTITION BY campaign, ad_network) AS network_weight
    FROM (SELECT DISTINCT campaign, ad_network, resp_id, w FROM ad)
)
SELECT campaign, a.ad_network AS network_a, b.ad_network AS network_b, count(*) AS sample_n,
       sum(a.w) / 1000 AS reach_000,
       100 * sum(a.w) / max(population) AS reach_per, 100 * sum(a.w) / max(a.network_weight) AS a_per,
       100 * sum(a.w) / max(b.network_weight) AS b_per
FROM met a JOIN met b USING (campaign, resp_id) JOIN size ON true
WHERE a.ad_network < b.ad_network
GROUP BY ALL
