WITH quarters AS (
    SELECT city_id, date_trunc('quarter', posted_on)::DATE AS quarter_start,
           count(*) AS count_advert, median(cost) AS cost
    FROM {priced_listings}
    GROUP BY ALL
)
SELECT this.* RENAME (cost AS median_cost_per_square_meter),
       this.cost / previous.cost AS ratio_to_previous,
       this.cost / year_before.cost AS ratio_to_year_before
FROM quarters this
LEFT JOIN quarters previous ON previous.city_id = this.city_id
    AND previous.quarter_start = this.quarter_start - INTERVAL 3 MONTH
LEFT JOIN quarters year_before ON year_before.city_id = this.city_id
    AND year_before.quarter_start = this.quarter_start - INTERVAL 1 YEAR
