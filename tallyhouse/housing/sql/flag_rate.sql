SELECT city_id, rooms, flag, count(*) AS count_flats, count(is_set) AS count_known,
       sum(is_set)::BIGINT AS count_flagged, avg(is_set) AS flag_rate
FROM flats UNPIVOT INCLUDE NULLS (is_set FOR flag IN (is_apartment, open_plan))
GROUP BY city_id, rooms, flag
