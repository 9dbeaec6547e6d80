SELECT 'listing_duration_profile' AS report, count(*) AS row_count FROM {listing_duration_profile}
UNION ALL SELECT 'listing_seasonality', count(*) FROM {listing_seasonality}
UNION ALL SELECT 'locality_market', count(*) FROM {locality_market}
