SELECT id, count_buy AS count_amount, avg_count_day, row_number() OVER by_gap AS gap_rank,
       ['high', 'moderate', 'low'][ntile(3) OVER by_gap] AS rank_day
FROM {purchases_per_buyer}
WHERE count_buy >= 25 AND id IS NOT NULL
WINDOW by_gap AS (ORDER BY avg_count_day NULLS LAST, id)
