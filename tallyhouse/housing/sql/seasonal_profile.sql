SELECT region, month(posted_on) AS number_month, count(*) AS count_advert,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_advert,
       avg(cost) AS avg_cost_per_square_meter, avg(days) AS avg_days_exposition,
       row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, number_month) AS rank_month
FROM {typical_listings}
WHERE year(posted_on) BETWEEN 2015 AND 2018
GROUP BY region, number_month
