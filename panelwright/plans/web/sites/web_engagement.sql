WITH person AS (
    SELECT resource_name, resp_id, w, sum(spent) AS spent, count(*) AS active, sum(own) AS own,
           sum(own * spent) AS own_spent
    FROM (SELECT resource_name, resp_id, w, research_date, own, sum(seconds) / 60 AS spent FROM site GROUP BY ALL)
    GROUP BY ALL
)
SELECT resource_name, sum(w * spent) / max(population) AS minutes_per_person,
       sum(w * spent) / nullif(sum(w), 0) AS minutes_per_user,
       100 * sum(w * spent) / (SELECT nullif(sum(w * seconds), 0) / 60 FROM media) AS attention_per,
       100 * sum(w * spent) / (SELECT nullif(sum(w * seconds), 0) / 60 FROM site) AS group_attention_per,
       sum(w * active) / nullif(sum(w), 0) AS days_reached, sum(w * age) / nullif(sum(w), 0) AS mean_age,
       sum(own_spent) / max(person_days) AS daily_minutes_per_person,
       sum(own_spent) / sum(own) AS daily_minutes_per_user
FROM person LEFT JOIN base USING (resp_id) JOIN size ON true
GROUP BY resource_name
