SELECT city, size AS count_advert, closed AS removal_advert,
       round((closed / size)::DECIMAL(38, 12), 2)::DOUBLE AS share_removal_advert,
       round(cost) AS avg_cost_per_square_meter, round(area) AS avg_total_area,
       round(apartments::DECIMAL(38, 12), 2)::DOUBLE AS share_is_apartment,
       round(open_plans::DECIMAL(38, 12), 2)::DOUBLE AS share_open_plan,
       round(days::DECIMAL(38, 10), 2)::DOUBLE AS avg_days_exposition,
       CASE WHEN days > 180 THEN 'over_6m'
            WHEN days >= 91 THEN '3_to_6m'
            WHEN days >= 31 AND days <= 90 THEN '1_to_3m'
            WHEN days >= 1 AND days <= 30 THEN 'up_to_1m'
            ELSE 'on_sale' END AS sales_period
FROM {province_localities}
WHERE size >= 20
