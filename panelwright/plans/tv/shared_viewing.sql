panel_date AS (SELECT research_date, row_number() OVER (ORDER BY research_date) AS n FROM panel_day GROUP BY 1),
base AS (SELECT * FROM panel_day WHERE research_date = (SELECT quantile_disc(research_date, 0.5) FROM panel_date)),
-- Sets of sessions. A second counts once within a set.
session_set AS (
    SELECT *, unnest([
        'ALL',
        CASE location_code WHEN 1 THEN 'HOME' WHEN 2 THEN 'COUNTRY_HOUSE' WHEN 4 THEN 'OUT_OF_HOME' END,
        CASE WHEN playback = 0 THEN 'LIVE' WHEN playback = 1 THEN 'LATER' WHEN playback <= 7 THEN 'DAYS_2_7' END,
        CASE WHEN playback <= 1 THEN 'SAME_DAY' WHEN playback <= 28 THEN 'DAYS_2_28' END
    ]) AS set_name
    FROM tv_viewing WHERE end_s > start_s
),
-- The stretches between a person's session boundaries in which at least one session is open.
covered AS (
    SELECT set_name, resp_id, research_date, channel_id, moment AS start_s, lead(moment) OVER clock AS end_s
    FROM (
        SELECT set_name, resp_id, research_date, channel_id, moment, sum(opens) AS opens
        FROM (SELECT *, unnest([start_s, end_s]) AS moment, unnest([1, -1]) AS opens FROM session_set)
        GROUP BY ALL
    )
    WINDOW clock AS (PARTITION BY set_name, resp_id, research_date, channel_id ORDER BY moment)
    QUALIFY sum(opens) OVER clock > 0
),
set_viewing AS (SELECT *, end_s - start_s AS seconds FROM covered JOIN panel_day USING (resp_id, research_date)),
viewing AS (SELECT * EXCLUDE (set_name) FROM set_viewing WHERE set_name = 'ALL' AND channel_id IS NOT NULL),
watched AS (
    SELECT *
    FROM (SELECT resp_id, research_date, channel_id, sum(seconds) AS seconds FROM viewing GROUP BY ALL)
    JOIN panel_day USING (resp_id, research_date)
),
channel AS (SELECT object_id AS channel_id, * FROM media_catalog WHERE kind = 'channel'),
audience (audience, only_sex, youngest, oldest) AS (
    VALUES ('ALL', NULL, 0, 999), ('MEN', 1, 0, 999), ('WOMEN', 2, 0, 999), ('ADULTS', NULL, 18, 999),
           ('A10_45', NULL, 10, 45), ('A12_24', NULL, 12, 24), ('A14_44', NULL, 14, 44), ('A14_59', NULL, 14, 59),
           ('A18_54', NULL, 18, 54), ('A18_64', NULL, 18, 64), ('A25_34', NULL, 25, 34), ('A25_49', NULL, 25, 49),
           ('A35_44', NULL, 35, 44), ('A45_PLUS', NULL, 45, 999), ('M20_44', 1, 20, 44), ('M25_45_BC', 1, 25, 45),
           ('W20_44', 2, 20, 44), ('W25_54', 2, 25, 54), ('W25_59', 2, 25, 59)
),
member AS (
    SELECT a.audience, resp_id, research_date, weight AS member_weight
    FROM panel_day JOIN audience a ON sex = coalesce(only_sex, sex) AND age BETWEEN youngest AND oldest
    WHERE a.audience <> 'M25_45_BC' OR income_group IN ('B', 'C')
),
base_member AS (SELECT * EXCLUDE (research_date) FROM member SEMI JOIN base USING (resp_id, research_date))
