WITH long AS (
    SELECT search_month, category, brand, weight, unnest(['sex', 'age_group', 'income', 'region']) AS attribute,
           unnest([sex, age_group, income, region]) AS attribute_value
    FROM profiled
),
whole AS (SELECT search_month, category, attribute, attribute_value, sum(weight) AS total FROM long GROUP BY ALL)
SELECT search_month, category, brand, attribute, attribute_value, sum(weight) / 1000 AS qcnt_000,
       round(100 * sum(weight) / nullif(max(total), 0) + 1e-10, 2) AS share_per
FROM long
JOIN whole USING (search_month, category, attribute, attribute_value)
JOIN gate USING (search_month, category, brand)
WHERE mean_sample >= 20
GROUP BY ALL
