WITH visits AS (SELECT * FROM {{enriched_fact}})
SELECT v.trans_id, v.trans_date, v.card_num, v.client_id, v.terminal_city,
       floor(min(abs(epoch(v.trans_date - o.trans_date))))::BIGINT AS gap_seconds
FROM visits v
JOIN visits o ON o.client_id = v.client_id AND o.terminal_city != v.terminal_city
WHERE abs(epoch(v.trans_date - o.trans_date)) < 3600
GROUP BY v.trans_id, v.trans_date, v.card_num, v.client_id, v.terminal_city, v.seq_no
