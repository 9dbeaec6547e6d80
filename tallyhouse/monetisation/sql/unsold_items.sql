SELECT item_code, game_items FROM item_catalog ANTI JOIN {paid_purchases} USING (item_code)
