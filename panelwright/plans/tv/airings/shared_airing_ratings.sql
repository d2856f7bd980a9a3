airing AS (SELECT *, end_s - start_s AS length FROM tv_airing),
-- What each person saw while each airing was on: of its channel, and of any channel.
seen AS (
    SELECT airing_id, resp_id, research_date,
           sum(least(a.end_s, v.end_s) - greatest(a.start_s, v.start_s)) AS any_seconds,
           sum(if(a.channel_id = v.channel_id, least(a.end_s, v.end_s) - greatest(a.start_s, v.start_s), 0)) AS own,
           own >= least(60, max(length)) AS is_contact
    FROM airing a JOIN viewing v USING (research_date)
    WHERE a.start_s < v.end_s AND v.start_s < a.end_s
    GROUP BY airing_id, resp_id, research_date
),
contact AS (SELECT airing_id, resp_id, research_date FROM seen WHERE is_contact),
rated AS (
    SELECT a.*, t.audience, population, coalesce(viewed, 0) AS viewed, coalesce(any_viewed, 0) AS any_viewed,
           coalesce(reached, 0) AS reached, 100 * coalesce(viewed, 0) / length / population AS rating,
           100 * viewed / any_viewed AS share
    FROM airing a
    JOIN audience t ON true
    LEFT JOIN (SELECT audience, research_date, sum(member_weight) AS population FROM member GROUP BY ALL)
        USING (audience, research_date)
    LEFT JOIN (
        SELECT airing_id, audience, sum(member_weight * own) AS viewed,
               sum(member_weight * any_seconds) AS any_viewed, sum(member_weight) FILTER (is_contact) AS reached
        FROM seen JOIN member USING (resp_id, research_date) GROUP BY ALL
    ) USING (airing_id, audience)
),
spot AS (
    SELECT s.airing_id, s.channel_id, s.research_date, s.start_s, s.issue_status, s.products,
           s.break_airing_id, s.program_airing_id, b.distribution, b.break_content,
           CASE s.duration_rule WHEN 'A' THEN coalesce(s.expected_s, s.length) WHEN 'B' THEN s.length ELSE 0 END / 20
               AS factor,
           CASE b.pricing WHEN 'MIN' THEN s.cost_min_rub WHEN 'GRP' THEN s.cost_grp_rub END AS cost_rub,
           CASE b.pricing WHEN 'MIN' THEN s.cost_min_usd WHEN 'GRP' THEN s.cost_grp_usd END AS cost_usd
    FROM airing s LEFT JOIN airing b ON b.airing_id = s.break_airing_id
    WHERE s.kind = 'spot'
),
campaign AS (
    SELECT DISTINCT advertiser, airing_id
    FROM (SELECT airing_id, unnest(products).advertiser AS advertiser FROM spot WHERE issue_status = 'R')
    WHERE advertiser IS NOT NULL
),
-- Every airing in each city that has its channel, and what people saw of it at home.
city_airing AS (
    SELECT m.city, a.*
    FROM (SELECT DISTINCT city FROM channel WHERE city IS NOT NULL) m
    JOIN channel c ON c.city IS NULL OR c.city = m.city
    JOIN airing a USING (channel_id)
),
home_seen AS (
    SELECT airing_id, resp_id, research_date, sum(least(a.end_s, v.end_s) - greatest(a.start_s, v.start_s)) AS own,
           own >= least(60, max(length)) AS is_contact
    FROM airing a JOIN set_viewing v USING (research_date, channel_id)
    WHERE set_name = 'HOME' AND a.start_s < v.end_s AND v.start_s < a.end_s
    GROUP BY airing_id, resp_id, research_date
)
