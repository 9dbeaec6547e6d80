SELECT city_id, count(*) - count(days_exposition) AS open_advert,
       count(days_exposition) AS removal_advert,
       avg(last_price) FILTER (days_exposition IS NULL) AS avg_open_price,
       avg(days_exposition) AS avg_days_exposition
FROM {advert_upsert} JOIN flats USING (id)
GROUP BY city_id
