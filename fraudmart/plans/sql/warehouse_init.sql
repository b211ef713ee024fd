SELECT *, if(entity = 'passports', DATE '1800-01-01', DATE '2024-02-28') AS max_update_dt
FROM (
    SELECT 'clients' AS entity, count(*) AS row_count FROM client_history
    UNION ALL SELECT 'accounts', count(*) FROM account_history
    UNION ALL SELECT 'cards', count(*) FROM card_history
    UNION ALL SELECT 'terminals', count(*) FROM terminal_history
    UNION ALL SELECT 'transactions', count(*) FROM stored_transactions
    UNION ALL SELECT 'passports', 0
)
