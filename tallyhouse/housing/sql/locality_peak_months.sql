WITH used AS (
    SELECT * FROM {typical_listings} WHERE year(posted_on) BETWEEN 2015 AND 2018
),
posted AS (
    SELECT DISTINCT ON (city_id) city_id, month(posted_on) AS posted_month, count(*) AS posted_count
    FROM used
    GROUP BY city_id, posted_month
    ORDER BY posted_count DESC, posted_month
),
removed AS (
    SELECT DISTINCT ON (city_id) city_id, month(removed_on) AS removed_month,
           count(*) AS removed_count
    FROM used
    WHERE days IS NOT NULL
    GROUP BY city_id, removed_month
    ORDER BY removed_count DESC, removed_month
)
SELECT *, (removed_month - posted_month + 12) % 12 AS lag_months
FROM (SELECT city_id, count(*) AS count_advert FROM used GROUP BY city_id)
JOIN posted USING (city_id)
LEFT JOIN removed USING (city_id)
WHERE count_advert >= 20
