SELECT m.source_system, m.year, m.month, count(DISTINCT m.customer_id) AS buyers,
       count(DISTINCT m.customer_id) FILTER (WHERE m.year * 100 + m.month = f.first_key) AS new_customers,
       count(DISTINCT m.customer_id) - count(DISTINCT m.customer_id) FILTER (WHERE m.year * 100 + m.month = f.first_key) AS returning_customers
FROM (SELECT DISTINCT source_system, customer_id, year, month FROM sales) m
JOIN (SELECT customer_id, min(year * 100 + month) AS first_key FROM sales GROUP BY customer_id) f
  ON f.customer_id = m.customer_id
GROUP BY m.source_system, m.year, m.month
