, bought AS (SELECT DISTINCT customer_id, product_id FROM sales),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, customers, a.n AS customers_a, b.n AS customers_b,
       CAST(CAST((20000 * customers + (a.n + b.n - customers)) // (2 * (a.n + b.n - customers)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS overlap_pct
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
