SELECT customer_id, source_system, count(DISTINCT transaction_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue,
       min(transaction_ts) AS first_purchase_ts, max(transaction_ts) AS last_purchase_ts,
       count(DISTINCT transaction_date) AS active_days
FROM sales GROUP BY customer_id, source_system
