SELECT source_system, sum(total_amount) AS revenue FROM sales GROUP BY source_system
