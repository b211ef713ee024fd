SELECT expired_passport, blacklisted, expired_contract, city_change, amount_guessing,
       count(*) AS transaction_count, count(fraud_verdict) AS reviewed_count,
       count(*) FILTER (fraud_verdict) AS confirmed_count,
       avg(fraud_verdict::INTEGER) AS confirmed_share
FROM {{labelled_fact}}
GROUP BY ALL
