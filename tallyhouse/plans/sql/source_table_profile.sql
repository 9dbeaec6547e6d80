WITH profiles AS (
    UNPIVOT (SELECT 'players' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM players) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'race' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM race) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'item_catalog' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM item_catalog) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'purchases' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM purchases) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'flats' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM flats) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'advertisement' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM advertisement) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'city' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM city) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'settlement_type' AS table_name,
                    [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
             FROM settlement_type) ON * EXCLUDE (table_name)
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count
FROM profiles
