WITH features AS (
    SELECT * FROM unnest(['days_exposition', 'cost_per_square_meter', 'total_area', 'rooms',
                          'balcony', 'ceiling_height', 'floors_total', 'parks_around3000',
                          'ponds_around3000']) WITH ORDINALITY AS listed(feature, place)),
measured AS (
    SELECT feature, region, [days, cost, total_area, rooms, balcony, ceiling_height, floors_total,
                             parks_around3000, ponds_around3000][place] AS value
    FROM {closed_town_listings}, features),
gaps AS (
    SELECT feature, value, count(*) FILTER (region = 'metro') OVER whole AS metro,
           count(*) FILTER (region = 'province') OVER whole AS province,
           count(*) FILTER (region = 'province') OVER so_far * metro
               - count(*) FILTER (region = 'metro') OVER so_far * province AS gap
    FROM measured WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)),
widest AS (SELECT DISTINCT ON (feature) * FROM gaps ORDER BY feature, abs(gap) DESC, value)
SELECT feature, coalesce(metro, 0) AS n_metro, coalesce(province, 0) AS n_province,
       if(metro * province > 0, value, NULL) AS gap_at,
       gap / nullif(metro * province, 0) AS largest_gap,
       abs(largest_gap) > 1.358 * sqrt(1 / nullif(metro, 0) + 1 / nullif(province, 0)) AS differs
FROM features LEFT JOIN widest USING (feature)
