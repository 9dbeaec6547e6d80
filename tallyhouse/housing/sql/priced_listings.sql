SELECT *
FROM {all_listings}
WHERE city_id IS NOT NULL AND posted_on IS NOT NULL AND last_price > 0 AND total_area > 0
