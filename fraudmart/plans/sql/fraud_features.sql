SELECT trans_date, amt, oper_result, valid_to, card_num, passport_num, passport_valid_to, phone,
       fio, terminal_city,
       ifnull(after.time, trans_date) AS next_trans_date,
       ifnull(after.city, terminal_city) AS next_city,
       ifnull(back_3.amt, amt) AS lag_amt_3,
       ifnull(back_2.amt, amt) AS lag_amt_2,
       ifnull(back_1.amt, amt) AS lag_amt_1,
       ifnull(back_3.time, trans_date) AS lag_time_3,
       ifnull(back_2.time, trans_date) AS lag_time_2,
       ifnull(back_1.time, trans_date) AS lag_time_1,
       ifnull(back_3.result, oper_result) AS lag_oper_res_3,
       ifnull(back_2.result, oper_result) AS lag_oper_res_2,
       ifnull(back_1.result, oper_result) AS lag_oper_res_1
FROM (
    SELECT * FROM {{labelled_fact}}
    UNION ALL BY NAME
    SELECT * FROM stored_transactions WHERE trans_date IS NULL
)
