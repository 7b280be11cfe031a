SELECT 'fact_sales' AS table_name, 'not_null' AS "check", 'transaction_id' AS "column", count(*) FILTER (WHERE transaction_id IS NULL) AS observed, count(*) FILTER (WHERE transaction_id IS NULL) = 0 AS passed FROM history_newest
UNION ALL
SELECT 'fact_sales' AS table_name, 'not_null' AS "check", 'customer_id' AS "column", count(*) FILTER (WHERE customer_id IS NULL) AS observed, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM history_newest
UNION ALL
SELECT 'fact_sales' AS table_name, 'not_null' AS "check", 'product_id' AS "column", count(*) FILTER (WHERE product_id IS NULL) AS observed, count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed FROM history_newest
UNION ALL
SELECT 'fact_sales' AS table_name, 'not_null' AS "check", 'store_id' AS "column", count(*) FILTER (WHERE store_id IS NULL) AS observed, count(*) FILTER (WHERE store_id IS NULL) = 0 AS passed FROM history_newest
UNION ALL
SELECT 'fact_sales', 'unique', 'transaction_id', count(*) - count(DISTINCT transaction_id), count(*) - count(DISTINCT transaction_id) = 0 FROM history_newest
UNION ALL
SELECT 'fact_sales', 'min_rows', NULL, count(*), count(*) >= 1000 FROM history_newest
UNION ALL
SELECT 'fact_sales', 'references', 'customer_id', count(*), count(*) = 0 FROM (SELECT DISTINCT customer_id FROM history_newest WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer))
UNION ALL
SELECT 'fact_sales', 'references', 'product_id', count(*), count(*) = 0 FROM (SELECT DISTINCT product_id FROM history_newest WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product))
UNION ALL
SELECT 'fact_sales', 'references', 'store_id', count(*), count(*) = 0 FROM (SELECT DISTINCT store_id FROM history_newest WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM dim_store))
