SELECT date_trunc('week', date)::DATE AS week_start, players.id IS NOT NULL AS known_player,
       race_id, payer, count(*) AS count_buy, sum(amount)::DOUBLE AS sum_buy,
       max(amount) AS max_amount
FROM {paid_purchases} LEFT JOIN players USING (id)
WHERE date IS NOT NULL
GROUP BY ALL
