WITH readings AS (
    SELECT region, days,
           unnest(['cost_per_square_meter', 'total_area', 'rooms', 'balcony', 'ceiling_height',
                   'floors_total', 'parks_around3000', 'ponds_around3000']) AS feature,
           unnest([cost, total_area, rooms, balcony, ceiling_height,
                   floors_total, parks_around3000, ponds_around3000]) AS x
    FROM {closed_town_listings}
),
ranks AS (
    SELECT region, feature, if(x IS NULL, NULL, rank() OVER by_x + count(*) OVER by_x) AS x_rank,
           rank() OVER by_days + count(*) OVER by_days AS days_rank
    FROM readings
    WINDOW by_x AS (PARTITION BY region, feature, x IS NULL ORDER BY x),
           by_days AS (PARTITION BY region, feature, x IS NULL ORDER BY days)
)
SELECT region, feature, count(x_rank) AS count_pairs,
       nullif(corr(x_rank, days_rank), 'NaN'::DOUBLE) AS rank_correlation
FROM ranks
GROUP BY region, feature
