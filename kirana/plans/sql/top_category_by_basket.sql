SELECT product_category, CASE WHEN order_count = 0 THEN NULL ELSE CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + order_count) // (2 * order_count)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS avg_basket_value, revenue, order_count
FROM (SELECT product_category, sum(total_amount) AS revenue,
             count(DISTINCT transaction_id) AS order_count
      FROM sales GROUP BY product_category)
ORDER BY avg_basket_value DESC NULLS LAST, product_category NULLS LAST LIMIT 1
