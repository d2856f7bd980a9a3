SELECT channel_id, object_name AS channel, weighted_avg(age, weight * seconds) AS mean_age,
       weighted_avg(if(sex = 2, 100, 0), weight * seconds) AS women_per,
       100 * sum(weight * seconds) / (SELECT sum(weight * seconds) FROM watched) AS share_per
FROM watched LEFT JOIN channel USING (channel_id)
GROUP BY channel_id, object_name
