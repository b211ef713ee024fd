SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, update_dt
FROM {{pending_lines}}
WHERE outcome = 'appended'
