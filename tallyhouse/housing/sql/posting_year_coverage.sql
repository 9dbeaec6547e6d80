SELECT year(day) AS posting_year, count(*) AS count_advert, min(day) AS first_posted,
       max(day) AS last_posted, count(DISTINCT month(day)) AS months_present,
       count(DISTINCT day) AS days_present, months_present = 12 AS is_whole
FROM (SELECT first_day_exposition AS day FROM advertisement)
GROUP BY posting_year
