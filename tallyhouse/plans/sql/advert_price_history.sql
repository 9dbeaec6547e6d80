WITH starts AS (
    SELECT *
    FROM {advert_versions}
    WHERE is_deleted <> 1 AND last_price IS NOT NULL
    QUALIFY last_price
        IS DISTINCT FROM lag(last_price) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT id, row_number() OVER history AS version_no, last_price, change_id AS from_change_id,
       changed_at AS valid_from, lead(change_id) OVER history AS to_change_id,
       last_price / nullif(lag(last_price) OVER history, 0) AS price_ratio
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
