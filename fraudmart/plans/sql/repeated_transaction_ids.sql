SELECT trans_id, count(*) AS row_count,
       count(DISTINCT (trans_date, amt, card_num, oper_type, oper_result, terminal))
           AS variant_count,
       min(amt) AS min_amt, max(amt) AS max_amt,
       min(update_dt) AS first_loaded_dt, max(update_dt) AS last_loaded_dt
FROM stored_transactions
WHERE trans_id IS NOT NULL
GROUP BY trans_id
HAVING count(*) > 1
