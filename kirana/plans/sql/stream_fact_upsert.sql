SELECT * EXCLUDE (priority)
FROM (
    SELECT *, 0 AS priority FROM history_fact
    UNION ALL
    SELECT * EXCLUDE (reason), 1 AS priority
    FROM (
        SELECT h.*,
               CASE WHEN h.customer_id IS NULL OR h.product_id IS NULL OR h.store_id IS NULL THEN 'null_key'
                    WHEN h.transaction_date IS NULL OR h.transaction_date < DATE '2022-01-01'
                         OR h.transaction_date > DATE '2026-12-31' THEN 'bad_date'
                    WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = h.customer_id) THEN 'orphan_customer'
                    WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = h.product_id) THEN 'orphan_product'
                    WHEN NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = h.store_id) THEN 'orphan_store'
               END AS reason
        FROM (SELECT *, CAST(transaction_ts AS DATE) AS transaction_date FROM daily_rows) h
    )
    WHERE reason IS NULL
)
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY last_updated_ts DESC NULLS LAST, priority) = 1
