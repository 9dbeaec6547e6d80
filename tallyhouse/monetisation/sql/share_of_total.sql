SELECT id, race_id, spend::DOUBLE AS sum_buy, count(*) OVER same_race AS race_buyers,
       (sum(spend) OVER same_race)::DOUBLE AS race_sum_buy,
       spend / sum(spend) OVER same_race AS share_of_race,
       spend / sum(spend) OVER () AS share_of_all
FROM (SELECT id, sum_buy AS spend FROM {purchases_per_buyer}) JOIN players USING (id)
WINDOW same_race AS (PARTITION BY race_id)
