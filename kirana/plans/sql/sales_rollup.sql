SELECT CASE grouping_id(source_system, store_city, store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'company' ELSE 'total' END AS level,
       source_system, store_city, store_id, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
       count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY ROLLUP (source_system, store_city, store_id)
