WITH judged AS (
    SELECT date_trunc('month', date)::DATE AS month_start, amount,
           CASE WHEN row_number() OVER (PARTITION BY id, item_code, amount, date) > 1 THEN 'repeat'
                WHEN id IS NULL OR item_code IS NULL OR amount IS NULL OR date IS NULL
                    THEN 'incomplete'
                WHEN amount <= 0 THEN 'not_positive'
                ELSE 'accepted' END AS status
    FROM purchases
)
SELECT month_start, status, count(*) AS row_count, sum(amount)::DOUBLE AS sum_amount
FROM judged
GROUP BY ALL
