WITH links AS (
    SELECT 1 AS link, id AS key, id IN (SELECT id FROM players) AS found FROM purchases
    UNION ALL SELECT 2, item_code, item_code IN (SELECT item_code FROM item_catalog) FROM purchases
    UNION ALL SELECT 3, race_id, race_id IN (SELECT race_id FROM race) FROM players
    UNION ALL SELECT 4, id, id IN (SELECT id FROM flats) FROM advertisement
    UNION ALL SELECT 5, id, id IN (SELECT id FROM advertisement) FROM flats
    UNION ALL SELECT 6, city_id, city_id IN (SELECT city_id FROM city) FROM flats
    UNION ALL SELECT 7, type_id, type_id IN (SELECT type_id FROM settlement_type) FROM flats
)
SELECT child_table, parent_table, count(link) AS child_rows, count(link) - count(key) AS null_rows,
       count(key) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM (
    VALUES (1, 'purchases', 'players'), (2, 'purchases', 'item_catalog'), (3, 'players', 'race'),
           (4, 'advertisement', 'flats'), (5, 'flats', 'advertisement'), (6, 'flats', 'city'),
           (7, 'flats', 'settlement_type')
) checks (number, child_table, parent_table)
LEFT JOIN links ON link = number
GROUP BY child_table, parent_table
