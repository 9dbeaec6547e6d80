SELECT count(*) AS count_amount, sum(amount)::DOUBLE AS sum_amount,
       max(amount)::DOUBLE AS max_amount, min(amount)::DOUBLE AS min_amount,
       round(avg(cents)) / 100 AS avg_amount, round(median(cents)) / 100 AS median_amount,
       round(stddev_samp(cents)) / 100 AS stddev_amount
FROM (SELECT amount, (amount::DECIMAL(38, 2) * 100)::BIGINT AS cents FROM purchases)
