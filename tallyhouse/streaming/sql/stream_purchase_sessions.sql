WITH marked AS (
    SELECT *,
           date > lag(date) OVER (PARTITION BY id ORDER BY date) + INTERVAL 30 MINUTE AS after_pause
    FROM {dated_purchases}
)
SELECT id, min(date) AS started_at, max(date) AS ended_at, count(*) AS count_buy,
       sum(amount)::DOUBLE AS sum_buy
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY date) AS pauses
    FROM marked
)
GROUP BY id, pauses
