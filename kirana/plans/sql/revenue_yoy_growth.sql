SELECT m.source_system, m.year, m.month, m.revenue, p.revenue AS prior_year_revenue,
       CASE WHEN p.revenue = 0 THEN NULL ELSE CAST(CAST(sign((m.revenue - p.revenue)) * sign(p.revenue) * ((2 * abs(CAST((m.revenue - p.revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST(p.revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.revenue * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS yoy_pct
FROM (SELECT source_system, year, month, sum(total_amount) AS revenue FROM sales GROUP BY ALL) m
LEFT JOIN (SELECT source_system, year, month, sum(total_amount) AS revenue FROM sales GROUP BY ALL) p
  ON p.source_system = m.source_system AND p.year = m.year - 1 AND p.month = m.month
ORDER BY m.source_system, m.year, m.month
