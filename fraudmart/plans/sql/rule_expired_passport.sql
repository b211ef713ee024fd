SELECT trans_id, trans_date, card_num, client_id, passport_num, passport_valid_to
FROM {{labelled_fact}}
WHERE expired_passport
