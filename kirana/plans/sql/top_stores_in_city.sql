SELECT store_id, store_name, store_type, source_system, revenue
FROM store_perf WHERE store_city = 'Kavalipur' ORDER BY revenue DESC NULLS LAST, store_id LIMIT 5
