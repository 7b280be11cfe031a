, months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM sales),
cohorts AS (
    SELECT m.customer_id, c.source_system, min(month) AS cohort_month
    FROM months m JOIN dim_customer c ON c.customer_id = m.customer_id GROUP BY ALL
),
sizes AS (SELECT source_system, cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY ALL),
active AS (
    SELECT source_system, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM months JOIN cohorts USING (customer_id) GROUP BY ALL
)
SELECT source_system, cohort_month, months_since, cohort_customers, active_customers,
       CAST(CAST((20000 * active_customers + cohort_customers) // (2 * cohort_customers) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS retention_pct
FROM active JOIN sizes USING (source_system, cohort_month)
