SELECT id, count(*) AS count_dated, min(purchased_at)::DATE AS first_day,
       max(purchased_at)::DATE AS last_day, avg(count_day) AS avg_count_day
FROM {purchase_gaps}
GROUP BY id
