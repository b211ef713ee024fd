WITH last_run AS (SELECT max(update_dt) AS run_dt FROM {{pending_days}}),
histories AS (
    SELECT 'clients' AS entity, client_id AS entity_key, run_dt FROM {{daily_clients}}
    UNION ALL SELECT 'accounts', account_num, run_dt FROM {{daily_accounts}}
    UNION ALL SELECT 'cards', card_num, run_dt FROM {{daily_cards}}
    UNION ALL SELECT 'terminals', terminal_id, run_dt FROM {{daily_terminals}}
    UNION ALL SELECT 'clients', client_id, NULL FROM client_history
    UNION ALL SELECT 'accounts', account_num, NULL FROM account_history
    UNION ALL SELECT 'cards', card_num, NULL FROM card_history
    UNION ALL SELECT 'terminals', terminal_id, NULL FROM terminal_history
), contents AS (
    SELECT entity, entity_key FROM histories WHERE run_dt IS NOT DISTINCT FROM (FROM last_run)
    UNION ALL SELECT 'transactions', trans_id FROM stored_transactions
    UNION ALL SELECT 'transactions', trans_id FROM {{transactions_load}}
    UNION ALL SELECT 'report', passport FROM {{daily_backlog_run}}
    UNION ALL
    SELECT 'passports', passport
    FROM blacklist_sheets
    WHERE update_dt <= DATE '2024-02-28' OR update_dt IN {{pending_days}}
    QUALIFY passport IS NULL OR update_dt = min(update_dt) OVER (PARTITION BY passport)
)
SELECT entity, count(contents.entity) AS row_count, count(DISTINCT entity_key) AS key_count,
       if(entity = 'report', NULL, ifnull((FROM last_run), DATE '2024-02-28')) AS max_update_dt
FROM unnest(['clients', 'accounts', 'cards', 'terminals', 'transactions', 'passports', 'report'])
     AS entities(entity)
LEFT JOIN contents USING (entity)
GROUP BY entity
