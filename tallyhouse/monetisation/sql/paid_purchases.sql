SELECT *, date::DATE AS day, date_trunc('month', date)::DATE AS month_start
FROM purchases
WHERE amount > 0
