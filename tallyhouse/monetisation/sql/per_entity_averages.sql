SELECT month_start, payer, count(DISTINCT id) AS count_users, count(*) AS count_buy,
       sum(amount)::DOUBLE AS sum_buy, count_buy / count_users AS avg_count_per_user,
       sum_buy / count_users AS avg_sum_per_user, avg(amount) AS avg_amount
FROM {dated_purchases} JOIN players USING (id)
GROUP BY month_start, payer
