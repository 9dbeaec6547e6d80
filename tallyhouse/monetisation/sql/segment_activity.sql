WITH counts AS (
    SELECT race_id, count(DISTINCT id) AS registered,
           count(DISTINCT id) FILTER (amount > 0) AS buyers,
           count(DISTINCT id) FILTER (amount > 0 AND payer = 1) AS paying,
           count(amount) AS sales, sum(amount) AS spend
    FROM players LEFT JOIN {paid_purchases} USING (id)
    GROUP BY race_id
    HAVING paying > 0
)
SELECT race, registered AS count_total_id, buyers AS count_users_buy_item,
       round((buyers / registered)::DECIMAL(38, 9), 2)::DOUBLE AS share_users_buy_item,
       round((paying / buyers)::DECIMAL(38, 9), 2)::DOUBLE AS share_payer_users,
       round((sales / buyers)::DECIMAL(38, 9), 2)::DOUBLE AS avg_count_buy_per_user,
       round((spend / buyers)::DECIMAL(38, 9), 2)::DOUBLE AS avg_sum_buy_per_user,
       round((spend / sales)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price_item_per_user
FROM counts JOIN race USING (race_id)
