SELECT 'payer_share' AS report, count(*) AS row_count FROM {payer_share}
UNION ALL SELECT 'payer_share_by_segment', count(*) FROM {payer_share_by_segment}
UNION ALL SELECT 'purchase_amount_stats', count(*) FROM {purchase_amount_stats}
UNION ALL SELECT 'zero_purchase_share', count(*) FROM {zero_purchase_share}
UNION ALL SELECT 'payer_activity', count(*) FROM {payer_activity}
UNION ALL SELECT 'item_popularity', count(*) FROM {item_popularity}
UNION ALL SELECT 'segment_activity', count(*) FROM {segment_activity}
UNION ALL SELECT 'purchase_frequency', count(*) FROM {purchase_frequency}
