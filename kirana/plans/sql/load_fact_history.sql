SELECT * FROM history_fact
