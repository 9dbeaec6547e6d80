SELECT * FROM {paid_purchases} WHERE id IS NOT NULL AND date IS NOT NULL
