SELECT trans_id, trans_date, card_num, amt, back_3.time AS first_reject_at, back_3.amt AS first_amt,
       trans_date - back_3.time <= INTERVAL 20 MINUTE AS whole_chain_in_limit
FROM {{labelled_fact}}
WHERE amount_guessing
