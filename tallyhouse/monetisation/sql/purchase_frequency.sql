WITH members AS (
    SELECT *, ntile(3) OVER (ORDER BY avg_count_day NULLS LAST, id NULLS LAST) AS tier
    FROM {purchases_per_buyer}
    WHERE count_buy >= 25
)
SELECT ['high', 'moderate', 'low'][tier] AS rank_day, count(id) AS count_id,
       sum(payer)::BIGINT AS count_payer_users,
       round((count_payer_users / count_id)::DECIMAL(38, 9), 2)::DOUBLE AS share_payer_users,
       round(avg(count_buy)::DECIMAL(38, 9), 2)::DOUBLE AS avg_count_amount_per_user,
       round(avg(avg_count_day)::DECIMAL(38, 9), 2)::DOUBLE AS avg_count_day_per_user
FROM members LEFT JOIN players USING (id)
GROUP BY tier
