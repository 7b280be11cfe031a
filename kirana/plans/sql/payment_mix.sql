SELECT payment_mode, count(*) AS txn_count, sum(total_amount) AS revenue
FROM sales GROUP BY payment_mode
