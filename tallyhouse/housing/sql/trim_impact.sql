WITH rules AS (
    SELECT unnest(['total_area_high', 'rooms_high', 'balcony_high', 'ceiling_height_high',
                   'ceiling_height_low', 'total_area_null']) AS trim_rule,
           unnest([total_area_limit, rooms_limit, balcony_limit, ceiling_height_limit_h,
                   ceiling_height_limit_l, NULL]) AS limit_value,
           unnest(range(6)) AS rule_no
    FROM {percentile_bounds}
),
readings AS (
    SELECT id, unnest(range(6)) AS rule_no,
           unnest([total_area, rooms, balcony, ceiling_height, ceiling_height, total_area]) AS x
    FROM flats
),
verdicts AS (
    SELECT *, id IS NOT NULL AND CASE trim_rule WHEN 'total_area_null' THEN x IS NULL
                                               WHEN 'ceiling_height_low' THEN x <= limit_value
                                               ELSE x >= limit_value END AS broken,
           count(*) FILTER (broken) OVER (PARTITION BY id) AS rules_broken
    FROM rules LEFT JOIN readings USING (rule_no)
)
SELECT trim_rule, limit_value, count(*) FILTER (broken) AS dropped,
       count(*) FILTER (x = limit_value) AS at_limit,
       count(*) FILTER (broken AND rules_broken = 1) AS dropped_alone,
       dropped / nullif(count(id), 0) AS share_dropped
FROM verdicts
GROUP BY trim_rule, limit_value
