SELECT store_id, store_name, store_city, store_state, store_type, source_system, revenue,
       order_count, CASE WHEN order_count = 0 THEN NULL ELSE CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + order_count) // (2 * order_count)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS avg_basket_value
FROM store_perf
