WITH sales AS (
    SELECT item_code, count(*) AS count_pay, count(*) / sum(count(*)) OVER () AS share_per_item
    FROM {paid_purchases}
    GROUP BY item_code
)
SELECT row_number() OVER best_first AS item_rank, *,
       sum(share_per_item) OVER best_first AS cumulative_share
FROM sales
WHERE item_code IS NOT NULL
WINDOW best_first AS (ORDER BY count_pay DESC, item_code)
QUALIFY item_rank <= 2
