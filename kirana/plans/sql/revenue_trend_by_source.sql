SELECT year, month, month_name, source_system, sum(revenue) AS revenue
FROM monthly GROUP BY year, month, month_name, source_system ORDER BY year, month, source_system
