SELECT span_start, count(*) AS count_amount, count(*) FILTER (amount = 0) AS zero_amount,
       round((zero_amount / count_amount)::DECIMAL(38, 14), 5)::DOUBLE AS share_zero_amount
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, date) - to_hours(unnest([0, 6, 12, 18])) AS span_start,
           amount
    FROM purchases
    WHERE amount IS NOT NULL AND date IS NOT NULL
)
GROUP BY span_start
HAVING zero_amount > 0
