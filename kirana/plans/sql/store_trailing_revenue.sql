, days AS (
    SELECT store_id, CAST(d AS DATE) AS sales_date
    FROM (SELECT store_id, min(transaction_date) AS first FROM sales GROUP BY store_id),
         unnest(generate_series(CAST(first AS TIMESTAMP), (SELECT CAST(max(transaction_date) AS TIMESTAMP) FROM sales), INTERVAL 1 DAY)) AS t(d)
),
daily AS (
    SELECT d.store_id, d.sales_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM days d LEFT JOIN sales s ON s.store_id = d.store_id AND s.transaction_date = d.sales_date GROUP BY ALL
)
SELECT a.store_id, a.sales_date, any_value(a.revenue) AS revenue,
       CAST(sum(b.revenue) FILTER (b.sales_date > a.sales_date - 7) AS DECIMAL(28, 2)) AS revenue_7d,
       CAST(sum(b.revenue) AS DECIMAL(28, 2)) AS revenue_28d
FROM daily a JOIN daily b ON b.store_id = a.store_id AND b.sales_date BETWEEN a.sales_date - 27 AND a.sales_date
GROUP BY a.store_id, a.sales_date
