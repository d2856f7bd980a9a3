SELECT usetype, advertiser, brand, sum(w) / 1000 AS ots_000,
       100 * sum(w) / sum(sum(w)) OVER (PARTITION BY usetype) AS sov_per, sum(w) FILTER (nth = 1) / 1000 AS reach_000,
       100000 * reach_000 / max(population) AS reach_per, ots_000 / reach_000 AS frequency,
       count(DISTINCT research_date) AS days_on_air
FROM (SELECT *, row_number() OVER (PARTITION BY usetype, advertiser, brand, resp_id) AS nth FROM ad) JOIN size ON true
GROUP BY usetype, advertiser, brand
