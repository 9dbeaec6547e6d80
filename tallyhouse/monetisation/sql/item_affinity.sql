WITH owned AS (
    SELECT id, item_code, count(*) OVER (PARTITION BY item_code) AS buyers
    FROM {paid_purchases}
    WHERE id IS NOT NULL AND item_code IS NOT NULL
    GROUP BY id, item_code
)
SELECT a.item_code AS item_a, b.item_code AS item_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS buyers_both,
       buyers_both * (SELECT count(DISTINCT id) FROM owned) / (a.buyers * b.buyers) AS lift,
       buyers_both / (a.buyers + b.buyers - buyers_both) AS overlap
FROM owned a JOIN owned b ON a.id = b.id AND a.item_code < b.item_code
GROUP BY a.item_code, b.item_code, a.buyers, b.buyers
