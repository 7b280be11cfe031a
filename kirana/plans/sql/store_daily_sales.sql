SELECT store_id, transaction_date, source_system, count(DISTINCT transaction_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS revenue
FROM sales GROUP BY store_id, transaction_date, source_system
