SELECT card_num, seq_no, trans_id, trans_date, amt,
       epoch(after.time - trans_date) / 60 AS minutes_to_next
FROM {{labelled_fact}}
WHERE card_num IS NOT NULL
