WITH closed AS (
    SELECT *, (days BETWEEN 1 AND 30)::INTEGER AS fast FROM {all_listings} WHERE days IS NOT NULL
),
segments AS (
    SELECT city_id, rooms, balcony, floors_total, is_apartment, open_plan,
           count(*) AS count_advert, sum(fast)::BIGINT AS count_fast,
           6 - bit_count(grouping(city_id, rooms, balcony, floors_total, is_apartment, open_plan))
               AS fixed
    FROM closed
    GROUP BY CUBE (city_id, rooms, balcony, floors_total, is_apartment, open_plan)
),
scored AS (
    SELECT * EXCLUDE (fixed),
           count_fast * (SELECT count(*) FROM closed)
               - count_advert * (SELECT sum(fast) FROM closed) AS score
    FROM segments
    WHERE fixed BETWEEN 1 AND 3 AND count_advert >= 20
      AND fixed = list_count([city_id, rooms, balcony, floors_total, is_apartment, open_plan])
)
SELECT * EXCLUDE (score), score / (SELECT count(*) FROM closed) AS excess_fast,
       rank() OVER (ORDER BY score DESC) AS segment_rank
FROM scored
QUALIFY segment_rank <= 50
