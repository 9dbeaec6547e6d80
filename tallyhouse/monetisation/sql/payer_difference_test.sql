WITH observations AS (
    SELECT payer, unnest(['count_buy', 'sum_buy']) AS measure,
           unnest([count_buy::DOUBLE, sum_buy::DOUBLE]) AS x
    FROM {purchases_per_buyer} JOIN players USING (id)
),
samples AS (
    SELECT measure, count(x) FILTER (payer = 1) AS n_paying, count(x) FILTER (payer = 0) AS n_other,
           avg(x) FILTER (payer = 1) AS mean_paying, avg(x) FILTER (payer = 0) AS mean_other,
           var_samp(x) FILTER (payer = 1) / n_paying AS a,
           var_samp(x) FILTER (payer = 0) / n_other AS b
    FROM (VALUES ('count_buy'), ('sum_buy')) measures (measure)
    LEFT JOIN observations USING (measure)
    GROUP BY measure
)
SELECT * EXCLUDE (a, b), (mean_paying - mean_other) / sqrt(nullif(a + b, 0)) AS t_statistic,
       nullif(a + b, 0) ^ 2 / (a ^ 2 / (n_paying - 1) + b ^ 2 / (n_other - 1)) AS degrees_of_freedom
FROM samples
