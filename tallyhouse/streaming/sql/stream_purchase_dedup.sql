-- The earliest load is kept when loads arrive in order; otherwise it may be any copy's.
SELECT id, item_code, amount, date AS purchased_at, min(loaded_at) AS loaded_at
FROM purchases
GROUP BY ALL
