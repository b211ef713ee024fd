SELECT trans_id, trans_date, card_num, account_num, valid_to,
       (trans_day - valid_to)::INTEGER AS days_overdue
FROM {{labelled_fact}}
WHERE expired_contract
