SELECT source_system, year, month, payment_mode, count(*) AS txn_count,
       sum(total_amount) AS revenue
FROM sales GROUP BY source_system, year, month, payment_mode
