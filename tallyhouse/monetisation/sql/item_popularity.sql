WITH sales AS {paid_purchases}
SELECT game_items, count(amount) AS count_pay,
       nullif(count_pay, 0) / (SELECT count(*) FROM sales) AS share_per_item,
       if(count_pay > 0, count(DISTINCT id), NULL)
           / (SELECT nullif(count(DISTINCT id), 0) FROM sales) AS share_users_pay_item
FROM item_catalog LEFT JOIN sales USING (item_code)
GROUP BY item_code, game_items
