WITH used AS (
    SELECT city_id, date_trunc('month', posted_on) AS came, date_trunc('month', removed_on) AS went
    FROM {all_listings}
    WHERE city_id IS NOT NULL AND posted_on IS NOT NULL AND coalesce(days, 0) >= 0
),
months AS (
    SELECT city_id,
           unnest(generate_series(min(came), (SELECT max(came) FROM used), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM used
    GROUP BY city_id
)
SELECT city_id, month_start, count(*) FILTER (came = month_start) AS posted,
       count(*) FILTER (went = month_start) AS removed,
       count(*) FILTER (came <= month_start AND (went IS NULL OR went > month_start))
           AS open_at_end,
       open_at_end / nullif(removed, 0) AS months_of_supply
FROM months JOIN used USING (city_id)
GROUP BY city_id, month_start
