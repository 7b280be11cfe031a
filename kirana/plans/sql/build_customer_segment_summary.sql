SELECT loyalty_segment, source_system, customers, revenue,
       CASE WHEN customers = 0 THEN NULL ELSE CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + customers) // (2 * customers)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS revenue_per_customer
FROM segments
