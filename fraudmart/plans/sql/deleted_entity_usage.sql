SELECT entity, entity_key, count(*) AS transaction_count,
       ifnull(sum(amt), 0)::DECIMAL(24, 2) AS amt_sum,
       min(trans_date) AS first_at, max(trans_date) AS last_at
FROM (
    SELECT amt, trans_date,
           unnest(['terminals', 'cards', 'accounts', 'clients']) AS entity,
           unnest([terminal, card_num, account_num, client_id]) AS entity_key,
           unnest([terminal_flag, card_flag, account_flag, client_flag]) AS flag
    FROM {{enriched_fact}}
)
WHERE flag = '1'
GROUP BY ALL
