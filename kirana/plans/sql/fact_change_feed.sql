SELECT w.transaction_id, 'insert' AS change_type, w.* EXCLUDE (transaction_id)
FROM winners w WHERE w.transaction_id NOT IN (SELECT transaction_id FROM history_fact)
UNION ALL
SELECT w.transaction_id, 'update_postimage', w.* EXCLUDE (transaction_id)
FROM winners w WHERE w.transaction_id IN (SELECT transaction_id FROM history_fact)
UNION ALL
SELECT h.transaction_id, 'update_preimage', h.* EXCLUDE (transaction_id)
FROM history_fact h WHERE h.transaction_id IN (SELECT transaction_id FROM winners)
