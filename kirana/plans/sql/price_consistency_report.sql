SELECT f.source_system, 'catalog_price_differs' AS issue, count(*) AS rows,
       CAST(sum(f.unit_price - p.unit_price) AS DECIMAL(38,2)) AS gap
FROM fact f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.unit_price IS NOT NULL AND p.unit_price IS NOT NULL AND f.unit_price <> p.unit_price
GROUP BY f.source_system
UNION ALL
SELECT f.source_system, 'amount_mismatch', count(*),
       CAST(sum(f.total_amount - f.quantity * f.unit_price) AS DECIMAL(38,2))
FROM fact f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.total_amount IS NOT NULL AND f.quantity IS NOT NULL AND f.unit_price IS NOT NULL
  AND f.total_amount <> f.quantity * f.unit_price
GROUP BY f.source_system
