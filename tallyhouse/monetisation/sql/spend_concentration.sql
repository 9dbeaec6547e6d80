SELECT id, sum(amount)::DOUBLE AS sum_buy, row_number() OVER biggest_first AS spend_rank,
       cume_dist() OVER biggest_first AS buyer_share,
       sum(sum(amount)) OVER biggest_first / sum(sum(amount)) OVER () AS cumulative_spend_share
FROM {paid_purchases}
WHERE id IS NOT NULL
GROUP BY id
WINDOW biggest_first AS (ORDER BY sum(amount) DESC, id)
