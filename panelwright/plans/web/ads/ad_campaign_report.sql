SELECT agency, brand, campaign, audience, sum(w) / 1000 AS reach_000, 100 * sum(w) / max(audience_weight) AS reach_per,
       sum(w * n) / 1000 AS ots_000, ots_000 / reach_000 AS frequency, reach_per * frequency AS grp,
       sum(if(n >= 2, w, 0)) / 1000 AS reach_2_plus_000, sum(if(n >= 3, w, 0)) / 1000 AS reach_3_plus_000,
       sum(if(n >= 4, w, 0)) / 1000 AS reach_4_plus_000, sum(if(n >= 5, w, 0)) / 1000 AS reach_5_plus_000
FROM (SELECT agency, brand, campaign, resp_id, w, count(*) AS n FROM ad GROUP BY ALL) JOIN by_sex USING (resp_id)
GROUP BY agency, brand, campaign, audience
