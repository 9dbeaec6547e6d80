SELECT id, city, type AS settlement_type, region, posted_on, removed_on, sales_period,
       cost AS cost_per_square_meter
FROM {typical_listings}
