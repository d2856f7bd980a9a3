SELECT date_trunc('month', research_date)::DATE AS research_month, audience,
       coalesce(sum(member_weight), 0) / count(DISTINCT research_date) / 1000 AS universe_000,
       count(resp_id) / count(DISTINCT research_date) AS sample_avg
FROM (SELECT research_date,
             unnest(['ALL', 'MEN', 'WOMEN', 'A12_24', 'A25_34', 'A35_44', 'A45_PLUS', 'M20_44', 'W20_44']) AS audience
      FROM panel_date)
LEFT JOIN member USING (research_date, audience)
GROUP BY ALL
