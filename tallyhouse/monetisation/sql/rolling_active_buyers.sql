WITH sales AS (SELECT *, min(day) OVER (PARTITION BY id) AS first_day FROM {dated_purchases}),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS purchase_day
    FROM sales
)
SELECT purchase_day, count(DISTINCT id) FILTER (day = purchase_day) AS buyers_1d,
       count(DISTINCT id) FILTER (day > purchase_day - 7) AS buyers_7d,
       count(DISTINCT id) AS buyers_30d,
       count(DISTINCT id) FILTER (first_day = purchase_day) AS new_buyers,
       coalesce(sum(amount) FILTER (day = purchase_day), 0)::DOUBLE AS sum_buy
FROM calendar LEFT JOIN sales ON day BETWEEN purchase_day - 29 AND purchase_day
GROUP BY purchase_day
