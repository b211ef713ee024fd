WITH batches AS (
    SELECT 'clients' AS entity, update_dt AS batch_dt, update_dt AS batch_max FROM client_extracts
    UNION SELECT 'accounts', update_dt, update_dt FROM account_extracts
    UNION SELECT 'cards', update_dt, update_dt FROM card_extracts
    UNION SELECT 'terminals', update_dt, update_dt FROM terminal_sheets
    UNION SELECT 'passports', update_dt, max(entry_dt) FROM blacklist_sheets GROUP BY update_dt
    UNION SELECT 'transactions', f.update_dt, r.update_dt
          FROM {{transaction_files}} f
          LEFT JOIN {{transactions_file_ingest}} r ON r.update_dt = f.update_dt
), marks AS (
    SELECT entity, batch_dt, greatest(DATE '1800-01-01', (
        SELECT max(batch_max) FROM batches e WHERE e.entity = b.entity AND e.batch_dt < b.batch_dt
    )) AS previous_dt, batch_max
    FROM batches b
)
SELECT *, greatest(previous_dt, batch_max) AS max_update_dt FROM marks
