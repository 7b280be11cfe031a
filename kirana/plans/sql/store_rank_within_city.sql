SELECT store_id, store_city, source_system, revenue,
       CAST(rank() OVER (PARTITION BY store_city ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS city_rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY store_city) = 0 THEN NULL ELSE CAST(CAST(sign(revenue) * sign(sum(revenue) OVER (PARTITION BY store_city)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(sum(revenue) OVER (PARTITION BY store_city) * 100 AS HUGEINT))) // (2 * abs(CAST(sum(revenue) OVER (PARTITION BY store_city) * 100 AS HUGEINT)))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS city_share_pct
FROM store_perf
