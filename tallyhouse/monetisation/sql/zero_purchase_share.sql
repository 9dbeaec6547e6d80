SELECT zeros AS zero_amount,
       round((zeros / nullif(known, 0))::DECIMAL(38, 14), 5)::DOUBLE AS share_zero_amount
FROM (SELECT count(*) FILTER (amount = 0) AS zeros, count(amount) AS known FROM purchases)
