SELECT id, item_code, game_items, count(*) AS count_pay,
       count(*) / sum(count(*)) OVER (PARTITION BY id) AS share_of_buyer,
       count(*) OVER (PARTITION BY id) AS distinct_items
FROM {paid_purchases} LEFT JOIN item_catalog USING (item_code)
WHERE id IS NOT NULL AND item_code IS NOT NULL
GROUP BY id, item_code, game_items
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count_pay DESC, item_code) = 1
