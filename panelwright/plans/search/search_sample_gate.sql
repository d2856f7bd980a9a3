SELECT * EXCLUDE (window_start), coalesce(mean_sample >= 20, false) AS passes,
       coalesce(mean_sample >= 20 AND window_start = search_month - INTERVAL 2 MONTH, false) AS passes_calendar
FROM gate
