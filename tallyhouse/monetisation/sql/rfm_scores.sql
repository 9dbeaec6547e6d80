SELECT id, max(max(day)) OVER () - max(day) AS recency_days, count(*) AS count_buy,
       sum(amount)::DOUBLE AS sum_buy,
       ntile(5) OVER (ORDER BY max(day), id) AS recency_score,
       ntile(5) OVER (ORDER BY count(*), id) AS frequency_score,
       ntile(5) OVER (ORDER BY sum(amount), id) AS spend_score
FROM {dated_purchases}
GROUP BY id
