WITH ranked AS (
    SELECT race_id, count_buy, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY count_buy) AS tied,
           rank() OVER (ORDER BY count_buy) + (tied - 1) / 2 AS place
    FROM {purchases_per_buyer} JOIN players USING (id) JOIN race USING (race_id)
),
races AS (
    SELECT race_id, count(*) AS buyers, median(count_buy) AS median_count_buy,
           avg(place) AS mean_rank, n, sum(tied * tied - 1) AS ties
    FROM ranked
    GROUP BY race_id, n
)
SELECT * EXCLUDE (n, ties),
       CASE WHEN buyers < n THEN
           12 / (n * (n + 1)) * sum(buyers * (mean_rank - (n + 1) / 2) ^ 2) OVER ()
               / nullif(1 - sum(ties) OVER () / (n ^ 3 - n), 0)
       END AS h_statistic
FROM races
