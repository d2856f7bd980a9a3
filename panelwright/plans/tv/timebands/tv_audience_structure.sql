WITH long AS (
    SELECT resp_id, research_date, weight AS w, unnest(['sex', 'education', 'income_group', 'region']) AS attribute,
           {'text': unnest([sex::VARCHAR, education, income_group, region])} AS value
    FROM panel_day
),
long_base AS (SELECT * FROM long SEMI JOIN base USING (research_date)),
viewed AS (
    SELECT channel_id, attribute, value, sum(w * seconds) AS t
    FROM watched JOIN long USING (resp_id, research_date) GROUP BY ALL
),
viewer AS (SELECT channel_id, resp_id FROM watched GROUP BY ALL HAVING sum(seconds) >= 60)
SELECT channel_id, attribute, value.text AS attribute_value, 100 * t / 86400 / u AS rtg_per,
       100 * t / sum(t) OVER (PARTITION BY attribute, value) AS share_per,
       100 * t / sum(t) OVER (PARTITION BY channel_id, attribute) AS sat_per,
       sat_per * (SELECT sum(weight) FROM panel_day) / u AS affinity,
       100 * coalesce(r, 0) / channel_reach AS sat_reach_per,
       sat_reach_per * (SELECT sum(weight) FROM base) / b AS affinity_reach
FROM viewed
JOIN (SELECT attribute, value, sum(w) AS u FROM long GROUP BY ALL) USING (attribute, value)
LEFT JOIN (SELECT attribute, value, sum(w) AS b FROM long_base GROUP BY ALL) USING (attribute, value)
LEFT JOIN (SELECT channel_id, attribute, value, sum(w) AS r FROM viewer JOIN long_base USING (resp_id) GROUP BY ALL)
    USING (channel_id, attribute, value)
LEFT JOIN (SELECT channel_id, sum(weight) AS channel_reach FROM viewer JOIN base USING (resp_id) GROUP BY ALL)
    USING (channel_id)
