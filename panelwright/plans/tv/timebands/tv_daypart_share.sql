WITH hours AS (
    SELECT research_date, unnest(['WHOLE_DAY', 'PRIME', 'MIXED']) AS daypart,
           3600 * unnest([5, 19, if(isodow(research_date) >= 6, 10, 19)]) AS opens,
           3600 * unnest([29, 23, 23]) AS closes
    FROM panel_date
),
sums AS (
    SELECT daypart, audience, channel_id, sum(weight * (least(end_s, closes) - greatest(start_s, opens))) AS t
    FROM viewing JOIN hours USING (research_date) JOIN member USING (resp_id, research_date)
    WHERE start_s < closes AND end_s > opens AND audience IN ('ALL', 'A18_54')
    GROUP BY ALL
)
SELECT daypart, audience, channel_id, 100 * t / capacity AS rtg_per,
       100 * t / sum(t) OVER (PARTITION BY daypart, audience) AS share_per
FROM sums
JOIN (SELECT daypart, audience, sum(member_weight * (closes - opens)) AS capacity
      FROM member JOIN hours USING (research_date) GROUP BY ALL) USING (daypart, audience)
