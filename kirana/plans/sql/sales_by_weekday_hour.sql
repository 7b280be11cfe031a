SELECT day_name, CAST(hour(transaction_ts) AS INTEGER) AS hour, count(*) AS txn_count,
       sum(total_amount) AS revenue
FROM sales GROUP BY day_name, hour(transaction_ts)
