SELECT CASE grouping(rooms, open_plan) WHEN 0 THEN 'layout' WHEN 1 THEN 'rooms' ELSE 'region' END
           AS group_level,
       region, rooms, open_plan, count(*) AS count_advert, count(days) AS removal_advert,
       median(days) AS median_days,
       count(*) FILTER (sales_period = 'up_to_1m') / count(*) AS share_up_to_1m,
       avg(total_area) AS avg_total_area
FROM {typical_listings}
WHERE type = 'town'
GROUP BY region, ROLLUP (rooms, open_plan)
