SELECT source_system, outcome, count(*) AS rows
FROM (
    SELECT r.source_system,
           CASE WHEN a.transaction_id IS NULL THEN 'not_after_watermark'
                WHEN r.rn > 1 THEN 'superseded_in_batch'
                WHEN c.reason IS NOT NULL THEN 'quarantined'
                WHEN h.transaction_id IS NULL THEN 'inserted'
                WHEN c.last_updated_ts > h.last_updated_ts THEN 'replaced'
                ELSE 'not_newer' END AS outcome
    FROM (
        SELECT d.*, (watermark.w IS NULL OR d.last_updated_ts > watermark.w) AS after,
               CASE WHEN watermark.w IS NULL OR d.last_updated_ts > watermark.w
                    THEN row_number() OVER (PARTITION BY d.transaction_id,
                         (watermark.w IS NULL OR d.last_updated_ts > watermark.w)
                         ORDER BY d.last_updated_ts DESC NULLS LAST) END AS rn
        FROM daily_rows d, watermark
    ) r
    LEFT JOIN (SELECT DISTINCT transaction_id FROM daily_after) a
           ON a.transaction_id = r.transaction_id AND r.after
    LEFT JOIN daily_classified c ON c.transaction_id = r.transaction_id AND r.after
    LEFT JOIN history_fact h ON h.transaction_id = r.transaction_id AND r.after
)
GROUP BY source_system, outcome
