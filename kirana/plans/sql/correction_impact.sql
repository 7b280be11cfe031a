SELECT h.source_system, CAST(year(h.transaction_date) AS INTEGER) AS year,
       CAST(month(h.transaction_date) AS INTEGER) AS month, count(*) AS corrected_rows,
       count(*) FILTER (WHERE h.transaction_date IS DISTINCT FROM w.transaction_date) AS moved_rows,
       sum(h.total_amount) AS revenue_before, sum(w.total_amount) AS revenue_after
FROM winners w JOIN history_fact h ON h.transaction_id = w.transaction_id
GROUP BY ALL
