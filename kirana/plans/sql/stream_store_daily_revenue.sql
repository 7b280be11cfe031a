SELECT source_system, store_id, transaction_date, sum(total_amount) AS revenue,
       count(DISTINCT transaction_id) AS orders
FROM (
    SELECT *, CAST(transaction_ts AS DATE) AS transaction_date FROM daily_rows
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated_ts DESC NULLS LAST,
        customer_id NULLS LAST, product_id NULLS LAST, store_id NULLS LAST, quantity NULLS LAST,
        unit_price NULLS LAST, total_amount NULLS LAST, transaction_ts NULLS LAST,
        payment_mode NULLS LAST) = 1
)
WHERE store_id IS NOT NULL AND transaction_ts IS NOT NULL
GROUP BY source_system, store_id, transaction_date
