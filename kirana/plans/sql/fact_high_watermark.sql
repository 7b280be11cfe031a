SELECT max(last_updated_ts) AS watermark FROM history_fact
