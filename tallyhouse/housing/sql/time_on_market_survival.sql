WITH lives AS (
    SELECT region, days IS NOT NULL AS closed,
           coalesce(removed_on, (SELECT max(first_day_exposition) FROM advertisement)) - posted_on
               AS day_count
    FROM {all_listings}
    WHERE posted_on IS NOT NULL AND coalesce(days, 0) >= 0
),
steps AS (
    SELECT region, day_count, at_risk, count(*) AS removed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY region ORDER BY day_count DESC) AS at_risk FROM lives
    )
    WHERE closed
    GROUP BY ALL
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY region ORDER BY day_count) AS survival
FROM steps
