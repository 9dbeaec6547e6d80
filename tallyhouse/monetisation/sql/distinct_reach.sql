WITH sales AS {dated_purchases},
months AS (SELECT month_start, count(DISTINCT id) AS month_buyers FROM sales GROUP BY month_start)
SELECT month_start, item_code, count(DISTINCT id) AS item_buyers, month_buyers,
       item_buyers / month_buyers AS reach
FROM sales JOIN months USING (month_start)
WHERE item_code IS NOT NULL
GROUP BY month_start, item_code, month_buyers
