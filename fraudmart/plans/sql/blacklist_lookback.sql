SELECT passport_num, entry_dt,
       count(*) FILTER (trans_day < entry_dt) AS before_count,
       ifnull(sum(amt) FILTER (trans_day < entry_dt), 0)::DECIMAL(24, 2) AS before_amt,
       count(*) FILTER (trans_day >= entry_dt) AS after_count,
       ifnull(sum(amt) FILTER (trans_day >= entry_dt), 0)::DECIMAL(24, 2) AS after_amt
FROM {{enriched_fact}}
JOIN {{blocked_passports}} USING (passport_num)
WHERE oper_result = 'SUCCESS' AND trans_day >= entry_dt - 30
GROUP BY ALL
