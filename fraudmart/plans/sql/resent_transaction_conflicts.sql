SELECT folder, file_name, line_no, l.trans_id, l.amt, l.oper_result,
       min(f.update_dt) AS first_loaded_dt, max(f.amt) AS stored_amt
FROM {{pending_lines}} l
JOIN (
    SELECT * EXCLUDE (fraud_verdict) FROM stored_transactions UNION ALL {{transactions_load}}
) f USING (trans_id)
WHERE outcome = 'known'
GROUP BY folder, file_name, line_no, l.trans_id, l.amt, l.oper_result
HAVING bool_and(
    (l.trans_date, l.amt, l.card_num, l.oper_type, l.oper_result, l.terminal) IS DISTINCT FROM
    (f.trans_date, f.amt, f.card_num, f.oper_type, f.oper_result, f.terminal)
)
