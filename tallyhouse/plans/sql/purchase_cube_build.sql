SELECT coalesce(nullif(concat_ws(',', if(grouping(month_start) = 0, 'month_start', NULL),
                                 if(grouping(race_id) = 0, 'race_id', NULL),
                                 if(grouping(payer) = 0, 'payer', NULL),
                                 if(grouping(item_code) = 0, 'item_code', NULL)), ''), 'total')
           AS grouped_by,
       month_start, race_id, payer, item_code, count(*) AS count_buy,
       sum(amount)::DOUBLE AS sum_buy, count(DISTINCT id) AS count_users
FROM {paid_purchases} LEFT JOIN players USING (id)
GROUP BY CUBE (month_start, race_id, payer, item_code)
HAVING count(*) > 0
