SELECT id, cost AS cost_per_square_meter, count(*) OVER recent AS count_comparables,
       avg(cost) OVER recent AS avg_comparable_cost, cost / avg_comparable_cost AS price_ratio
FROM {priced_listings}
WHERE rooms IS NOT NULL
WINDOW recent AS (
    PARTITION BY city_id, rooms ORDER BY posted_on
    RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
