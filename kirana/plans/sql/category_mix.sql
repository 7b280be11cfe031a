SELECT product_category, revenue, CASE WHEN total = 0 THEN NULL ELSE CAST(CAST(sign(revenue) * sign(total) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(total * 100 AS HUGEINT))) // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS pct_of_total
FROM (SELECT product_category, revenue, sum(revenue) OVER () AS total
      FROM (SELECT product_category, sum(total_amount) AS revenue FROM sales GROUP BY product_category))
ORDER BY revenue DESC NULLS LAST, product_category
