SELECT product_category, sum(total_amount) AS revenue FROM sales WHERE fiscal_year = 2024
GROUP BY product_category ORDER BY revenue DESC NULLS LAST, product_category
