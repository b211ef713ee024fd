WITH staged AS (
    SELECT 'clients' AS feed, update_dt, client_id AS staged_key FROM {{clients_snapshots}}
    UNION ALL SELECT 'accounts', update_dt, account_num FROM {{accounts_snapshots}}
    UNION ALL SELECT 'cards', update_dt, card_num FROM {{cards_snapshots}}
    UNION ALL SELECT 'terminals', update_dt, terminal_id FROM {{terminals_snapshots}}
    UNION ALL SELECT 'transactions', update_dt, trans_id FROM {{transactions_file_ingest}}
    UNION ALL SELECT 'passports', update_dt, passport FROM blacklist_sheets
), refreshes AS (
    SELECT update_dt, table_name, replace(table_name, '_keys', '') AS feed
    FROM {{pending_days}}, unnest([
        'clients', 'accounts', 'cards', 'terminals', 'transactions', 'passports',
        'clients_keys', 'accounts_keys', 'cards_keys', 'terminals_keys'
    ]) AS names(table_name)
)
SELECT update_dt, table_name, count(staged.feed) AS row_count,
       count(DISTINCT staged_key) AS key_count
FROM refreshes
LEFT JOIN staged USING (feed, update_dt)
GROUP BY ALL
