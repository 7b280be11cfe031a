SELECT customer_id, 'acquirer' AS source_system, CAST(sum(n) AS BIGINT) AS raw_rows,
       count(*) AS distinct_versions
FROM (SELECT customer_id, count(*) AS n FROM acquirer_customers
      GROUP BY customer_id, first_name, last_name, city, state, signup_date, loyalty_segment)
GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT CAST(cust_no AS VARCHAR), 'acquired', CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT cust_no, count(*) AS n FROM acquired_customers
      GROUP BY cust_no, loyalty_tier, family_name, given_name, town, state_name, joined_on)
GROUP BY cust_no HAVING count(*) >= 2
