SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY count(DISTINCT id) DESC, count(*) DESC, item_code
       ) AS item_rank,
       item_code, game_items, count(DISTINCT id) AS buyers, count(*) AS count_pay
FROM {dated_purchases} JOIN item_catalog USING (item_code)
GROUP BY month_start, item_code, game_items
QUALIFY item_rank <= 10
