WITH sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY id) AS cohort_month FROM {dated_purchases}
),
cohorts AS (SELECT cohort_month, count(DISTINCT id) AS cohort_size FROM sales GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_size,
       count(DISTINCT id) AS active_buyers, active_buyers / cohort_size AS retention,
       sum(amount)::DOUBLE AS sum_buy,
       sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY month_start)
           / cohort_size AS cumulative_spend_per_buyer
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, cohort_size, month_start
