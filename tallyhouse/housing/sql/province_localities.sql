SELECT city, count(*) AS size, count(days) AS closed, avg(cost) AS cost, avg(total_area) AS area,
       sum(is_apartment) / nullif(sum(sum(is_apartment)) OVER (), 0) AS apartments,
       sum(open_plan) / nullif(sum(sum(open_plan)) OVER (), 0) AS open_plans, avg(days) AS days
FROM {typical_listings}
WHERE region = 'province' AND city IS NOT NULL
GROUP BY city
