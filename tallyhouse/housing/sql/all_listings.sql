SELECT *, first_day_exposition AS posted_on, days_exposition AS days,
       posted_on + round_even(days, 0)::INTEGER AS removed_on,
       last_price::DOUBLE / nullif(total_area, 0) AS cost,
       if(city = 'Velmarsk', 'metro', 'province') AS region,
       CASE WHEN days > 180 THEN 'over_6m'
            WHEN days >= 91 THEN '3_to_6m'
            WHEN days >= 31 AND days <= 90 THEN '1_to_3m'
            WHEN days >= 1 AND days <= 30 THEN 'up_to_1m' END AS sales_period
FROM flats JOIN advertisement USING (id)
LEFT JOIN city USING (city_id)
LEFT JOIN settlement_type USING (type_id)
