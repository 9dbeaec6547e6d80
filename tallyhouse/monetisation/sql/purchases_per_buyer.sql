SELECT id, count(*) AS count_buy, sum(amount) AS sum_buy, min(day) AS first_day,
       max(day) AS last_day, sum(gap) / nullif(count(gap), 0) AS avg_count_day
FROM (SELECT *, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS gap FROM {paid_purchases})
GROUP BY id
