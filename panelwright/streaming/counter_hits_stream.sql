SELECT ts::DATE AS hit_date, tag_name, partner, device, count(DISTINCT contact_id) AS hits
FROM web_contact WHERE side = 'ad'
GROUP BY ALL
