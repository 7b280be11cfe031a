SELECT key_column, key_value, source_system, count(*) AS rows
FROM (
    SELECT 'customer_id' AS key_column, customer_id AS key_value, source_system
    FROM (SELECT customer_id, source_system FROM history_rows
          UNION ALL SELECT customer_id, source_system FROM daily_rows)
    WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)
    UNION ALL
    SELECT 'product_id', product_id, source_system
    FROM (SELECT product_id, source_system FROM history_rows
          UNION ALL SELECT product_id, source_system FROM daily_rows)
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL
    SELECT 'store_id', store_id, source_system
    FROM (SELECT store_id, source_system FROM history_rows
          UNION ALL SELECT store_id, source_system FROM daily_rows)
    WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM dim_store)
)
GROUP BY key_column, key_value, source_system
