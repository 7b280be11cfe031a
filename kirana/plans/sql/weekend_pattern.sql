SELECT is_weekend, CASE WHEN count(total_amount) = 0 THEN NULL ELSE CAST(CAST(sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS avg_txn_value,
       count(*) AS txn_count
FROM sales GROUP BY is_weekend
