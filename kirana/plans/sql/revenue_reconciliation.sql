SELECT f.source_system, f.fact_rows, f.fact_revenue, w.wide_rows, w.wide_revenue,
       CAST(m.r AS DECIMAL(38,2)) AS monthly_revenue, CAST(s.r AS DECIMAL(38,2)) AS store_revenue,
       CAST(g.r AS DECIMAL(38,2)) AS segment_revenue
FROM (SELECT source_system, count(*) AS fact_rows, sum(total_amount) AS fact_revenue FROM fact GROUP BY ALL) f
LEFT JOIN (SELECT source_system, count(*) AS wide_rows, sum(total_amount) AS wide_revenue FROM sales GROUP BY ALL) w USING (source_system)
LEFT JOIN (SELECT source_system, sum(revenue) AS r FROM monthly GROUP BY ALL) m USING (source_system)
LEFT JOIN (SELECT source_system, sum(revenue) AS r FROM store_perf GROUP BY ALL) s USING (source_system)
LEFT JOIN (SELECT source_system, sum(revenue) AS r FROM segments GROUP BY ALL) g USING (source_system)
