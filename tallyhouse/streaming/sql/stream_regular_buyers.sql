SELECT id, count(*) AS count_amount, min(purchased_at) AS first_at, max(purchased_at) AS last_at,
       max(purchased_at) FILTER (purchase_no = 25) AS regular_since, avg(count_day) AS avg_count_day
FROM {purchase_gaps}
GROUP BY id
HAVING count_amount >= 25
