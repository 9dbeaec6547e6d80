SELECT id, item_code, amount, date AS purchased_at,
       quantile_disc(amount, 0.99) OVER item AS amount_limit,
       amount / median(amount::DOUBLE) OVER item AS times_median
FROM {paid_purchases}
WHERE item_code IS NOT NULL
WINDOW item AS (PARTITION BY item_code)
QUALIFY amount > amount_limit
