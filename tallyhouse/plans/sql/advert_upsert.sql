SELECT id, first_day_exposition, days_exposition, last_price, change_id
FROM {advert_versions}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
    AND is_deleted <> 1
