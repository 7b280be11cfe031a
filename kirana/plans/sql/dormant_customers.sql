SELECT c.customer_id, c.source_system, l.last_purchase_date,
       CAST(DATE '2025-01-08' - l.last_purchase_date AS INTEGER) AS days_since
FROM dim_customer c
LEFT JOIN (SELECT customer_id, max(transaction_date) AS last_purchase_date FROM sales GROUP BY customer_id) l
  ON l.customer_id = c.customer_id
WHERE l.last_purchase_date IS NULL OR l.last_purchase_date < DATE '2025-01-08' - INTERVAL 180 DAY
