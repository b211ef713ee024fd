SELECT trans_id, trans_date, amt, card_num, terminal, terminal_type, terminal_city, account_num,
       valid_to, client_id, passport_num, passport_valid_to, phone
FROM {{enriched_fact}}
