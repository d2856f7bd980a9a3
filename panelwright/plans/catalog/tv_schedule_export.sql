SELECT a.airing_id, nullif(c.object_name, '') AS channel, a.kind,
       nullif(if(a.kind = 'program', a.title, p.title), '') AS title,
       strftime(a.research_date, '%d.%m.%Y') AS date_text,
       printf('%02d:%02d:%02d', a.start_s // 3600, a.start_s // 60 % 60, a.start_s % 60) AS start_text,
       printf('%02d:%02d:%02d', a.end_s // 3600, a.end_s // 60 % 60, a.end_s % 60) AS end_text,
       replace(start_text, ':', '')::INTEGER AS start_hhmmss, a.research_date + to_seconds(a.start_s) AS start_ts,
       isodow(a.research_date)::INTEGER AS weekday
FROM tv_airing a
LEFT JOIN tv_airing p ON p.airing_id = a.program_airing_id
LEFT JOIN media_catalog c ON c.object_id = a.channel_id
