SELECT day AS purchase_day, item_code, count(*) AS count_pay, sum(amount)::DOUBLE AS sum_amount
FROM {paid_purchases}
WHERE loaded_at BETWEEN date AND date + INTERVAL 72 HOUR
GROUP BY ALL
