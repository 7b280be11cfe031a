SELECT product_category, sum(total_amount) AS revenue FROM sales
GROUP BY product_category ORDER BY revenue DESC NULLS LAST, product_category
