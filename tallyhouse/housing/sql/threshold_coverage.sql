WITH localities AS {province_localities}
SELECT min_count, count(size) AS localities_kept, coalesce(sum(size), 0)::BIGINT AS listings_kept,
       listings_kept / (SELECT sum(size) FROM localities) AS share_kept
FROM (SELECT size AS min_count FROM localities UNION SELECT 20)
LEFT JOIN localities ON size >= min_count
GROUP BY min_count
