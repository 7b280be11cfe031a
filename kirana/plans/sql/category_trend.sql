SELECT year, month, month_name, product_category, sum(total_amount) AS revenue
FROM sales WHERE year = 2024 AND product_category IN ('Beverages', 'Snacks')
GROUP BY year, month, month_name, product_category ORDER BY month, product_category
