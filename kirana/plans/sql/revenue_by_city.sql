SELECT store_city, sum(total_amount) AS revenue FROM sales GROUP BY store_city
ORDER BY revenue DESC NULLS LAST, store_city NULLS LAST
