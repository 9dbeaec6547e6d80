WITH months AS {town_months},
postings AS (SELECT * FROM months WHERE side = 'sellers'),
repeated AS (
    SELECT * REPLACE (
        'buyers' AS side,
        round((count_advert / (SELECT sum(count_advert) FROM months WHERE side = 'buyers'))
              ::DECIMAL(38, 12), 2)::DOUBLE AS share_advert
    )
    FROM postings
)
SELECT *
FROM (SELECT COLUMNS('.+') AS 'posted_\0' FROM postings)
JOIN (SELECT COLUMNS('.+') AS 'removed_\0' FROM repeated)
    ON posted_number_month = removed_number_month
