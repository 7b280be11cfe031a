SELECT source_system, count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers, sum(total_amount) AS total_revenue,
       CASE WHEN count(DISTINCT transaction_id) = 0 THEN NULL ELSE CAST(CAST(sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(DISTINCT transaction_id)) // (2 * count(DISTINCT transaction_id))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value
FROM sales GROUP BY source_system
