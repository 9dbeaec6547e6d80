SELECT region, sales_period, count(*) AS count_advert,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_in_region
FROM {closed_town_listings}
GROUP BY region, sales_period
