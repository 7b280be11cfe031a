SELECT source_system, count(*) AS txn_count, max(last_updated_ts) AS latest
FROM fact GROUP BY source_system
