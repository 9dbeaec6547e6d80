SELECT count(*) AS count_pay, count(*) FILTER (amount <= 1) AS count_micro,
       count_micro / nullif(count_pay, 0) AS share_micro,
       sum(if(amount <= 1, amount, 0)) / sum(amount) AS share_micro_amount
FROM {paid_purchases}
