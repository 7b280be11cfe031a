SELECT d.source_system, d.transaction_date, count(*) AS rows,
       count(*) FILTER (WHERE d.last_updated_ts > watermark.w) AS kept_rows,
       count(*) - count(*) FILTER (WHERE d.last_updated_ts > watermark.w) AS dropped_rows
FROM (SELECT *, CAST(transaction_ts AS DATE) AS transaction_date FROM daily_rows) d, watermark
WHERE d.transaction_id NOT IN (SELECT transaction_id FROM history_fact)
  AND d.transaction_date IS NOT NULL AND d.transaction_date <= CAST(watermark.w AS DATE)
GROUP BY d.source_system, d.transaction_date
