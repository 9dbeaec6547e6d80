SELECT count(*) AS total_users, sum(payer)::BIGINT AS count_payer,
       sum(payer) / nullif(count(payer), 0) AS share_payer_users
FROM players
