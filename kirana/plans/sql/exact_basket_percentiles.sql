, placed AS (
    SELECT source_system, total_amount, row_number() OVER (PARTITION BY source_system ORDER BY total_amount) AS place,
           count(*) OVER (PARTITION BY source_system) AS n
    FROM sales WHERE total_amount IS NOT NULL
)
SELECT source_system, min(total_amount) FILTER (place * 100 >= n * 50) AS p50,
       min(total_amount) FILTER (place * 100 >= n * 90) AS p90, min(total_amount) FILTER (place * 100 >= n * 99) AS p99
FROM placed GROUP BY source_system
