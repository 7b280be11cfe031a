SELECT transaction_id, 'history' AS batch, source_system, reason, last_updated_ts
FROM history_classified WHERE reason IS NOT NULL
UNION ALL
SELECT transaction_id, 'daily' AS batch, source_system, reason, last_updated_ts
FROM daily_classified WHERE reason IS NOT NULL
