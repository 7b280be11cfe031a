SELECT 'acquirer' AS source_system, 'history' AS batch, CAST(sum(n) AS BIGINT) AS raw_rows,
       count(*) AS distinct_ids, count(*) FILTER (WHERE n >= 2) AS repeated_ids,
       count(*) FILTER (WHERE n >= 2 AND v >= 2) AS conflicting_ids
FROM (SELECT transaction_id AS id, count(*) AS n FROM acquirer_txn_history GROUP BY transaction_id) r
JOIN (SELECT transaction_id AS id, count(*) AS v FROM (SELECT DISTINCT * FROM acquirer_txn_history) GROUP BY transaction_id) d USING (id)
UNION ALL
SELECT 'acquirer' AS source_system, 'daily' AS batch, CAST(sum(n) AS BIGINT) AS raw_rows,
       count(*) AS distinct_ids, count(*) FILTER (WHERE n >= 2) AS repeated_ids,
       count(*) FILTER (WHERE n >= 2 AND v >= 2) AS conflicting_ids
FROM (SELECT transaction_id AS id, count(*) AS n FROM acquirer_txn_daily GROUP BY transaction_id) r
JOIN (SELECT transaction_id AS id, count(*) AS v FROM (SELECT DISTINCT * FROM acquirer_txn_daily) GROUP BY transaction_id) d USING (id)
UNION ALL
SELECT 'acquired' AS source_system, 'history' AS batch, CAST(sum(n) AS BIGINT) AS raw_rows,
       count(*) AS distinct_ids, count(*) FILTER (WHERE n >= 2) AS repeated_ids,
       count(*) FILTER (WHERE n >= 2 AND v >= 2) AS conflicting_ids
FROM (SELECT txn_no AS id, count(*) AS n FROM acquired_txn_history GROUP BY txn_no) r
JOIN (SELECT txn_no AS id, count(*) AS v FROM (SELECT DISTINCT * FROM acquired_txn_history) GROUP BY txn_no) d USING (id)
UNION ALL
SELECT 'acquired' AS source_system, 'daily' AS batch, CAST(sum(n) AS BIGINT) AS raw_rows,
       count(*) AS distinct_ids, count(*) FILTER (WHERE n >= 2) AS repeated_ids,
       count(*) FILTER (WHERE n >= 2 AND v >= 2) AS conflicting_ids
FROM (SELECT txn_no AS id, count(*) AS n FROM acquired_txn_daily GROUP BY txn_no) r
JOIN (SELECT txn_no AS id, count(*) AS v FROM (SELECT DISTINCT * FROM acquired_txn_daily) GROUP BY txn_no) d USING (id)
