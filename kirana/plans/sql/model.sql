-- The sales model in DuckDB SQL: conformed sources, dimensions, calendar, the
-- history fact, the daily increment merged newer-wins, and the wide table S.
WITH
customer_rows AS (
    SELECT customer_id, first_name, last_name, city, state,
           CASE WHEN regexp_matches(signup_date, '^\d{4}-\d{2}-\d{2}$')
                THEN try_cast(signup_date AS DATE) END AS signup_date,
           loyalty_segment, 'acquirer' AS source_system
    FROM acquirer_customers
    UNION ALL
    SELECT CAST(cust_no AS VARCHAR), given_name, family_name, town, state_name, joined_on,
           loyalty_tier, 'acquired'
    FROM acquired_customers
),
dim_customer AS (
    SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, first_name,
           last_name, city, state, signup_date, loyalty_segment, source_system
    FROM customer_rows
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS LAST,
        last_name NULLS LAST, city NULLS LAST, state NULLS LAST, signup_date NULLS LAST,
        loyalty_segment NULLS LAST, source_system NULLS LAST) = 1
),
product_rows AS (
    SELECT product_id, product_name, category, brand, unit_price, unit_of_measure,
           'acquirer' AS source_system
    FROM acquirer_products
    UNION ALL
    SELECT CAST(sku AS VARCHAR), item_desc, item_category, brand_name, mrp, uom, 'acquired'
    FROM acquired_products
),
dim_product AS (
    SELECT product_id, product_name,
           array_to_string(list_transform(string_split(category, ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
           array_to_string(list_transform(string_split(brand, ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS brand,
           CAST(round(unit_price, 2) AS DECIMAL(18, 2)) AS unit_price, unit_of_measure,
           source_system
    FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
        category NULLS LAST, brand NULLS LAST, unit_price NULLS LAST,
        unit_of_measure NULLS LAST, source_system NULLS LAST) = 1
),
store_rows AS (
    SELECT store_id, store_name, city, state, store_type,
           CASE WHEN regexp_matches(opened_date, '^\d{4}-\d{2}-\d{2}$')
                THEN try_cast(opened_date AS DATE) END AS opened_date,
           'acquirer' AS source_system
    FROM acquirer_stores
    UNION ALL
    SELECT CAST(outlet_no AS VARCHAR), outlet_name, town, state_name, outlet_format,
           opened_on, 'acquired'
    FROM acquired_outlets
),
dim_store AS (
    SELECT * FROM store_rows
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_name NULLS LAST,
        city NULLS LAST, state NULLS LAST, store_type NULLS LAST, opened_date NULLS LAST,
        source_system NULLS LAST) = 1
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_key,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
           CAST(weekofyear(d) AS INTEGER) AS week_of_year,
           CAST(day(d) AS INTEGER) AS day_of_month, dayname(d) AS day_name,
           isodow(d) >= 6 AS is_weekend,
           CAST(CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year
    FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
),
history_rows AS (
    SELECT transaction_id, customer_id, product_id, store_id, quantity, unit_price,
           total_amount,
           CASE WHEN regexp_matches(transaction_ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_cast(transaction_ts AS TIMESTAMP) END AS transaction_ts,
           payment_mode,
           CASE WHEN regexp_matches(last_updated_ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_cast(last_updated_ts AS TIMESTAMP) END AS last_updated_ts,
           'acquirer' AS source_system
    FROM acquirer_txn_history
    UNION ALL
    SELECT CAST(txn_no AS VARCHAR), CAST(cust_no AS VARCHAR), CAST(sku AS VARCHAR),
           CAST(outlet_no AS VARCHAR), qty, price, amount, txn_time, pay_type, modified_at,
           'acquired'
    FROM acquired_txn_history
),
daily_rows AS (
    SELECT transaction_id, customer_id, product_id, store_id, quantity, unit_price,
           total_amount,
           CASE WHEN regexp_matches(transaction_ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_cast(transaction_ts AS TIMESTAMP) END AS transaction_ts,
           payment_mode,
           CASE WHEN regexp_matches(last_updated_ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_cast(last_updated_ts AS TIMESTAMP) END AS last_updated_ts,
           'acquirer' AS source_system
    FROM acquirer_txn_daily
    UNION ALL
    SELECT CAST(txn_no AS VARCHAR), CAST(cust_no AS VARCHAR), CAST(sku AS VARCHAR),
           CAST(outlet_no AS VARCHAR), qty, price, amount, txn_time, pay_type, modified_at,
           'acquired'
    FROM acquired_txn_daily
),
history_dated AS (
    SELECT *, CAST(transaction_ts AS DATE) AS transaction_date FROM history_rows
),
history_newest AS (
    SELECT * FROM history_dated
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated_ts DESC NULLS LAST,
        customer_id NULLS LAST, product_id NULLS LAST, store_id NULLS LAST, quantity NULLS LAST,
        unit_price NULLS LAST, total_amount NULLS LAST, transaction_ts NULLS LAST,
        payment_mode NULLS LAST, source_system NULLS LAST) = 1
),
history_classified AS (
    SELECT h.*,
           CASE WHEN h.customer_id IS NULL OR h.product_id IS NULL OR h.store_id IS NULL THEN 'null_key'
                WHEN h.transaction_date IS NULL OR h.transaction_date < DATE '2022-01-01'
                     OR h.transaction_date > DATE '2026-12-31' THEN 'bad_date'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = h.customer_id) THEN 'orphan_customer'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = h.product_id) THEN 'orphan_product'
                WHEN NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = h.store_id) THEN 'orphan_store'
           END AS reason
    FROM history_newest h
),
history_fact AS (
    SELECT * EXCLUDE (reason) FROM history_classified WHERE reason IS NULL
),
watermark AS (
    SELECT max(last_updated_ts) AS w FROM history_fact
),
daily_after AS (
    SELECT d.*, CAST(d.transaction_ts AS DATE) AS transaction_date
    FROM daily_rows d, watermark
    WHERE watermark.w IS NULL OR d.last_updated_ts > watermark.w
),
daily_newest AS (
    SELECT * FROM daily_after
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated_ts DESC NULLS LAST,
        customer_id NULLS LAST, product_id NULLS LAST, store_id NULLS LAST, quantity NULLS LAST,
        unit_price NULLS LAST, total_amount NULLS LAST, transaction_ts NULLS LAST,
        payment_mode NULLS LAST, source_system NULLS LAST) = 1
),
daily_classified AS (
    SELECT h.*,
           CASE WHEN h.customer_id IS NULL OR h.product_id IS NULL OR h.store_id IS NULL THEN 'null_key'
                WHEN h.transaction_date IS NULL OR h.transaction_date < DATE '2022-01-01'
                     OR h.transaction_date > DATE '2026-12-31' THEN 'bad_date'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = h.customer_id) THEN 'orphan_customer'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = h.product_id) THEN 'orphan_product'
                WHEN NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_id = h.store_id) THEN 'orphan_store'
           END AS reason
    FROM daily_newest h
),
daily_clean AS (
    SELECT * EXCLUDE (reason) FROM daily_classified WHERE reason IS NULL
),
winners AS (
    SELECT d.* FROM daily_clean d
    LEFT JOIN history_fact h ON h.transaction_id = d.transaction_id
    WHERE h.transaction_id IS NULL OR d.last_updated_ts > h.last_updated_ts
),
fact AS (
    SELECT * FROM history_fact
    WHERE transaction_id NOT IN (SELECT transaction_id FROM winners)
    UNION ALL
    SELECT * FROM winners
),
sales AS (
    SELECT f.transaction_id, f.transaction_ts, f.transaction_date, d.year, d.quarter, d.month,
           d.month_name, d.day_name, d.is_weekend, d.fiscal_year, f.customer_id,
           c.full_name AS customer_name, c.city AS customer_city, c.state AS customer_state,
           c.loyalty_segment, f.product_id, p.product_name, p.category AS product_category,
           p.brand AS product_brand, p.unit_of_measure, f.store_id, s.store_name,
           s.city AS store_city, s.state AS store_state, s.store_type, f.quantity,
           f.unit_price, f.total_amount, f.payment_mode, f.source_system
    FROM fact f
    JOIN dim_customer c ON c.customer_id = f.customer_id
    JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_store s ON s.store_id = f.store_id
    JOIN dim_date d ON d.date_key = f.transaction_date
),
monthly AS (
    SELECT year, month, month_name, fiscal_year, source_system, product_category,
           sum(total_amount) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
           count(DISTINCT transaction_id) AS order_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM sales GROUP BY ALL
),
store_perf AS (
    SELECT store_id, store_name, store_city, store_state, store_type, source_system,
           sum(total_amount) AS revenue, count(DISTINCT transaction_id) AS order_count
    FROM sales GROUP BY ALL
),
segments AS (
    SELECT loyalty_segment, source_system, count(DISTINCT customer_id) AS customers,
           sum(total_amount) AS revenue
    FROM sales GROUP BY ALL
)
