WITH events AS (
    SELECT unnest(['sellers', 'buyers']) AS side,
           month(unnest([posted_on, removed_on])) AS number_month, cost, total_area
    FROM {typical_listings}
    WHERE type = 'town' AND year(posted_on) BETWEEN 2015 AND 2018
)
SELECT side, number_month, count(*) AS count_advert,
       round((count(*) / sum(count(*)) OVER (PARTITION BY side))::DECIMAL(38, 12), 2)::DOUBLE
           AS share_advert,
       round(avg(cost)) AS avg_cost_per_square_meter, round(avg(total_area)) AS avg_total_area,
       row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, number_month) AS rank_month
FROM events
WHERE number_month IS NOT NULL
GROUP BY side, number_month
