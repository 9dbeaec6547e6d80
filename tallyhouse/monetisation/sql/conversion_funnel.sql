WITH progress AS (
    SELECT race_id, unnest(range(1, 6)) AS stage_no,
           unnest(['registered', 'buyer', 'repeat', 'regular', 'paying_regular']) AS stage,
           unnest([true, count_buy >= 1, count_buy >= 2, count_buy >= 25,
                   count_buy >= 25 AND payer = 1]) AS reached
    FROM players LEFT JOIN {purchases_per_buyer} USING (id)
)
SELECT race_id, stage_no, stage, count(*) FILTER (reached) AS count_users,
       count_users
           / nullif(lag(count_users) OVER (PARTITION BY race_id ORDER BY stage_no), 0) AS step_rate,
       count_users / count(*) AS overall_rate
FROM progress
GROUP BY race_id, stage_no, stage
