WITH sales AS (SELECT *, max(amount) OVER (PARTITION BY id) AS dearest FROM {paid_purchases}),
floors AS (SELECT unnest([0.10, 0.50, 1.00, 5.00, 10.00])::DECIMAL(18, 2) AS min_amount)
SELECT min_amount, count(amount) AS count_below, coalesce(sum(amount), 0)::DOUBLE AS sum_below,
       count(DISTINCT id) AS buyers_touched,
       count(DISTINCT id) FILTER (dearest < min_amount) AS buyers_lost,
       count_below / (SELECT nullif(count(*), 0) FROM sales) AS share_below
FROM floors LEFT JOIN sales ON amount < min_amount
GROUP BY min_amount
