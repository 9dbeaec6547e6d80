SELECT item_code, count(*) AS count_rows, count(amount) AS count_known,
       sum(amount)::DOUBLE AS sum_amount, min(amount)::DOUBLE AS min_amount,
       max(amount)::DOUBLE AS max_amount, avg(amount) AS avg_amount,
       median(amount::DOUBLE) AS median_amount, stddev_samp(amount) AS stddev_amount
FROM purchases
GROUP BY item_code
