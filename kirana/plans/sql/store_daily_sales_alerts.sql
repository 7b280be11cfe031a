, days AS (
    SELECT store_id, CAST(d AS DATE) AS sales_date
    FROM (SELECT store_id, min(transaction_date) AS first FROM sales GROUP BY store_id),
         unnest(generate_series(CAST(first AS TIMESTAMP), (SELECT CAST(max(transaction_date) AS TIMESTAMP) FROM sales), INTERVAL 1 DAY)) AS t(d)
),
daily AS (
    SELECT d.store_id, d.sales_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM days d LEFT JOIN sales s ON s.store_id = d.store_id AND s.transaction_date = d.sales_date GROUP BY ALL
),
judged AS (
    SELECT a.store_id, a.sales_date, any_value(a.revenue) AS revenue, min(b.revenue) AS usual_low, max(b.revenue) AS usual_high
    FROM daily a JOIN daily b ON b.store_id = a.store_id AND (a.sales_date - b.sales_date) % 7 = 0
                             AND a.sales_date - b.sales_date BETWEEN 7 AND 7 * 26
    GROUP BY a.store_id, a.sales_date HAVING count(*) = 26
)
SELECT store_id, sales_date, revenue, usual_low, usual_high, CASE WHEN revenue > usual_high THEN 'high' ELSE 'low' END AS alert
FROM judged WHERE revenue NOT BETWEEN usual_low AND usual_high
