SELECT f.trans_id, f.trans_date, f.card_num, f.update_dt, d.event_type AS daily_event_type,
       f.event_type
FROM {{labelled_fact}} f
LEFT JOIN {{labelled_daily}} d USING (card_num, seq_no)
WHERE d.event_type IS DISTINCT FROM f.event_type
