SELECT sales_period, region, count(*) AS count_advert,
       round((count(*) / sum(count(*)) OVER ())::DECIMAL(38, 12), 2)::DOUBLE AS share_advert,
       round(avg(cost)) AS avg_cost_per_square_meter, round(avg(total_area)) AS avg_total_area,
       first(rooms::BIGINT ORDER BY alike DESC, rooms) FILTER (sales_period IS NOT NULL)
           AS mode_rooms,
       median(rooms) AS median_rooms, median(balcony) AS median_balcony,
       median(floors_total) AS median_floors_total,
       median(parks_around3000) AS median_parks_around3000,
       median(ponds_around3000) AS median_ponds_around3000,
       round((sum(is_apartment) / nullif(sum(sum(is_apartment)) OVER (), 0))
             ::DECIMAL(38, 12), 2)::DOUBLE AS share_is_apartment,
       round((sum(open_plan) / nullif(sum(sum(open_plan)) OVER (), 0))
             ::DECIMAL(38, 12), 2)::DOUBLE AS share_open_plan
FROM (
    SELECT *, count(rooms) OVER (PARTITION BY sales_period, region, rooms) AS alike
    FROM {closed_town_listings}
)
GROUP BY sales_period, region
