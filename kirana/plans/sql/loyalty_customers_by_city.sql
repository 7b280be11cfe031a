SELECT customer_city, loyalty_segment, count(DISTINCT customer_id) AS customers
FROM sales WHERE loyalty_segment IN ('Gold', 'Platinum')
GROUP BY customer_city, loyalty_segment
