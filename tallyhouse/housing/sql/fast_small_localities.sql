WITH ranked AS (
    SELECT city, row_number() OVER (ORDER BY size DESC, city) AS volume_rank, size AS count_advert,
           days AS avg_days_exposition
    FROM {province_localities}
    WHERE size >= 20
)
SELECT *
FROM ranked
WHERE avg_days_exposition < (SELECT min(avg_days_exposition) FROM ranked WHERE volume_rank <= 3)
