WITH split AS (
    SELECT search_month, category, brand, sum(weight) / 1000 AS qcnt_000,
           sum(if(sex = 'female', weight, 0)) / 1000 AS qcnt_000_female,
           sum(if(sex = 'male', weight, 0)) / 1000 AS qcnt_000_male
    FROM profiled JOIN gate USING (search_month, category, brand)
    WHERE mean_sample >= 20 AND sex IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(100 * qcnt_000_female / nullif(qcnt_000, 0) + 1e-10, 1) AS per_female,
       round(100 * qcnt_000_male / nullif(qcnt_000, 0) + 1e-10, 1) AS per_male
FROM split
