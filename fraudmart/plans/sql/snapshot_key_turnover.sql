WITH snapshots AS (
    SELECT entity, update_dt, list_distinct(list(nullif(entity_key, ''))) AS keys
    FROM (
        SELECT 'clients' AS entity, update_dt, client_id AS entity_key FROM {{clients_snapshots}}
        UNION ALL SELECT 'accounts', update_dt, account_num FROM {{accounts_snapshots}}
        UNION ALL SELECT 'cards', update_dt, card_num FROM {{cards_snapshots}}
        UNION ALL SELECT 'terminals', update_dt, terminal_id FROM {{terminals_snapshots}}
        UNION ALL SELECT 'clients', DATE '-infinity', client_id FROM {{live client_history}}
        UNION ALL SELECT 'accounts', DATE '-infinity', account_num FROM {{live account_history}}
        UNION ALL SELECT 'cards', DATE '-infinity', card_num FROM {{live card_history}}
        UNION ALL SELECT 'terminals', DATE '-infinity', terminal_id FROM {{live terminal_history}}
    )
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(keys, 1, []) OVER (PARTITION BY entity ORDER BY update_dt) AS previous_keys
    FROM snapshots
)
SELECT entity, update_dt, len(keys) AS key_count,
       len(keys) - len(list_intersect(keys, previous_keys)) AS added_count,
       len(previous_keys) - len(list_intersect(keys, previous_keys)) AS dropped_count,
       dropped_count / nullif(len(previous_keys), 0) AS dropped_share
FROM pairs
WHERE isfinite(update_dt)
