SELECT product_id, product_name, product_category, product_brand AS brand,
       sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM sales GROUP BY product_id, product_name, product_category, product_brand
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
