WITH steps AS (
    SELECT item_code AS from_item, lead(item_code) OVER history AS to_item,
           lead(day) OVER history - day AS gap
    FROM {dated_purchases}
    WHERE item_code IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY date, item_code)
)
SELECT from_item, to_item, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS probability,
       avg(gap) AS avg_count_day
FROM steps
WHERE to_item IS NOT NULL
GROUP BY from_item, to_item
