SELECT trans_id, trans_date, card_num, client_id, passport_num, entry_dt,
       (entry_dt <= trans_day) IS TRUE AS already_listed
FROM {{enriched_fact}}
JOIN {{blocked_passports}} USING (passport_num)
