SELECT posting_year,
       CASE WHEN days IS NULL THEN 'on_sale'
            WHEN days > 180 THEN 'over_6m'
            WHEN days >= 91 THEN '3_to_6m'
            WHEN days >= 31 AND days <= 90 THEN '1_to_3m'
            WHEN days >= 1 AND days <= 30 THEN 'up_to_1m' END AS sales_period,
       count(*) AS count_advert,
       count(*) / sum(count(*)) OVER (PARTITION BY posting_year) AS share_in_year
FROM (SELECT year(first_day_exposition) AS posting_year, days_exposition AS days FROM advertisement)
GROUP BY posting_year, sales_period
