SELECT * REPLACE (sum_buy::DOUBLE AS sum_buy) FROM {purchases_per_buyer} WHERE id IS NOT NULL
