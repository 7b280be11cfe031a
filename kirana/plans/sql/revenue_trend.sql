SELECT year, month, month_name, fiscal_year, sum(revenue) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units_sold
FROM monthly GROUP BY year, month, month_name, fiscal_year ORDER BY year, month
