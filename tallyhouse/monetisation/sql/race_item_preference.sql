WITH lifts AS (
    SELECT race_id, race, item_code, count(*) AS count_pay,
           count(*) * sum(count(*)) OVER ()
               / (sum(count(*)) OVER (PARTITION BY race_id)
                  * sum(count(*)) OVER (PARTITION BY item_code)) AS lift
    FROM {paid_purchases} JOIN players USING (id) JOIN race USING (race_id)
    WHERE item_code IS NOT NULL
    GROUP BY race_id, race, item_code
)
SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY lift DESC, item_code) AS item_rank,
       race, item_code, count_pay, lift
FROM lifts
WHERE count_pay >= 5
QUALIFY item_rank <= 5
