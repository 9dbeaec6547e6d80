SELECT race, count(*) AS total_users, sum(payer)::BIGINT AS payer_users,
       round(avg(payer)::DECIMAL(38, 12), 2)::DOUBLE AS share_payer_users
FROM players JOIN race USING (race_id)
GROUP BY ALL
