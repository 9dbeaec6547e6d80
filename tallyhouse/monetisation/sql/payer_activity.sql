SELECT CASE players.payer WHEN 0 THEN 'non_paying' WHEN 1 THEN 'paying' END AS payer,
       count(*) AS count_users,
       round(avg(count_buy)::DECIMAL(38, 9), 2)::DOUBLE AS avg_count_per_user,
       round(avg(sum_buy)::DECIMAL(38, 9), 2)::DOUBLE AS avg_sum_per_user
FROM {purchases_per_buyer} JOIN players USING (id)
GROUP BY players.payer
