SELECT trans_id, trans_date, card_num, terminal_city, terminal_start_dt, account_num, card_start_dt,
       client_id, account_start_dt, passport_num, client_start_dt
FROM {{combinations}}
