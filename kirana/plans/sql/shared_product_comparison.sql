, named AS (
    SELECT product_id, source_system, trim(regexp_replace(lower(product_name), '\s+', ' ', 'g')) AS shared_name
    FROM dim_product WHERE product_name IS NOT NULL
),
sold AS (
    SELECT product_id, sum(quantity) AS units, sum(total_amount) AS revenue FROM sales GROUP BY product_id
),
company AS (
    SELECT shared_name, source_system, count(*) AS products, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM named LEFT JOIN sold USING (product_id) GROUP BY ALL
),
priced AS (
    SELECT *, CASE WHEN units = 0 THEN NULL ELSE CAST(CAST(sign(revenue) * sign(units) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + abs(units)) // (2 * abs(units))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS avg_price
    FROM company
)
SELECT a.shared_name, a.products, a.units, a.revenue, a.avg_price, b.products, b.units, b.revenue, b.avg_price
FROM priced a JOIN priced b ON a.shared_name = b.shared_name
WHERE a.source_system = 'acquirer' AND b.source_system = 'acquired'
