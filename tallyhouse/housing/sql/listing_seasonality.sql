WITH months AS {town_months}
SELECT *
FROM (SELECT COLUMNS('.+') AS 'posted_\0' FROM months WHERE side = 'sellers')
FULL JOIN (SELECT COLUMNS('.+') AS 'removed_\0' FROM months WHERE side = 'buyers')
    ON posted_number_month = removed_number_month
