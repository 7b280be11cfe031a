SELECT year, month,
       sum(total_amount) FILTER (WHERE source_system = 'acquirer') AS acquirer_revenue,
       count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquirer') AS acquirer_orders,
       CASE WHEN count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquirer') = 0 THEN NULL ELSE CAST(CAST(sign(sum(total_amount) FILTER (WHERE source_system = 'acquirer')) * ((2 * abs(CAST(sum(total_amount) FILTER (WHERE source_system = 'acquirer') * 100 AS HUGEINT)) + count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquirer')) // (2 * count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquirer'))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS acquirer_aov,
       sum(total_amount) FILTER (WHERE source_system = 'acquired') AS acquired_revenue,
       count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquired') AS acquired_orders,
       CASE WHEN count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquired') = 0 THEN NULL ELSE CAST(CAST(sign(sum(total_amount) FILTER (WHERE source_system = 'acquired')) * ((2 * abs(CAST(sum(total_amount) FILTER (WHERE source_system = 'acquired') * 100 AS HUGEINT)) + count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquired')) // (2 * count(DISTINCT transaction_id) FILTER (WHERE source_system = 'acquired'))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS acquired_aov
FROM sales GROUP BY year, month ORDER BY year, month
