SELECT id, row_number() OVER history AS purchase_no, date AS purchased_at, item_code, amount,
       day - lag(day) OVER history AS count_day
FROM {dated_purchases}
WINDOW history AS (PARTITION BY id ORDER BY date, item_code NULLS LAST, amount)
