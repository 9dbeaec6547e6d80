WITH spend AS (SELECT id, month_start, sum(amount) AS amount FROM {dated_purchases} GROUP BY ALL),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM spend),
compared AS (
    SELECT month_start, coalesce(amount, 0) AS now, coalesce(lag(amount) OVER own, 0) AS before,
           count(amount) OVER own AS active_months
    FROM months CROSS JOIN (SELECT DISTINCT id FROM spend) LEFT JOIN spend USING (id, month_start)
    WINDOW own AS (PARTITION BY id ORDER BY month_start)),
moved AS (
    SELECT *, CASE WHEN now = 0 THEN 'lapsed' WHEN active_months = 1 THEN 'new'
                   WHEN before = 0 THEN 'returned' WHEN now > before THEN 'grew'
                   WHEN now < before THEN 'shrank' ELSE 'steady' END AS movement
    FROM compared WHERE now + before > 0)
SELECT month_start, movement, count(now) AS buyers, coalesce(sum(now), 0)::DOUBLE AS sum_buy,
       coalesce(sum(now - before), 0)::DOUBLE AS spend_change
FROM months
CROSS JOIN (SELECT unnest(['new', 'returned', 'grew', 'shrank', 'steady', 'lapsed']) AS movement)
LEFT JOIN moved USING (month_start, movement)
GROUP BY month_start, movement
