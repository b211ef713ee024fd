-- The stored transactions under the narrow reading of the blacklist and guessing rules.
SELECT * REPLACE (list_position([
    expired_passport OR entry_dt <= trans_day,
    expired_contract,
    city_change,
    amount_guessing AND trans_date - back_3.time <= INTERVAL 20 MINUTE
], true)::VARCHAR AS event_type)
FROM {{labelled_fact}}
LEFT JOIN {{blocked_passports}} USING (passport_num)
