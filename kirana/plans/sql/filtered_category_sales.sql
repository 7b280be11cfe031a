SELECT product_category, sum(total_amount) AS revenue FROM sales
WHERE year = 2024 AND quarter = 4 AND source_system = 'acquired' AND store_city = 'Kavalipur'
GROUP BY product_category ORDER BY revenue DESC NULLS LAST, product_category
