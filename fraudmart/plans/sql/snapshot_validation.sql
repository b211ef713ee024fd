WITH records AS (
    SELECT 'clients' AS entity, update_dt, client_id AS entity_key, to_json(s) AS record,
           greatest(length(client_id), length(first_name), length(patronymic), length(phone)) > 20
               OR length(last_name) > 40 OR length(passport_num) > 15 AS overlong
    FROM {{clients_snapshots}} s
    UNION ALL
    SELECT 'accounts', update_dt, account_num, to_json(s),
           length(account_num) > 40 OR length(client) > 20
    FROM {{accounts_snapshots}} s
    UNION ALL
    SELECT 'cards', update_dt, card_num, to_json(s),
           length(card_num) > 25 OR length(account_num) > 40
    FROM {{cards_snapshots}} s
    UNION ALL
    SELECT 'terminals', update_dt, terminal_id, to_json(s),
           length(terminal_id) > 10 OR length(terminal_type) > 10 OR length(terminal_city) > 30
               OR length(terminal_address) > 100
    FROM {{terminals_snapshots}} s
), compared AS (
    SELECT *, nullif(entity_key, '') AS proper_key, count(*) OVER same_key AS copies,
           count(DISTINCT record) OVER same_key AS variants
    FROM records
    WINDOW same_key AS (PARTITION BY entity, update_dt, entity_key)
)
SELECT entity, update_dt, count(*) AS row_count, count(*) - count(proper_key) AS missing_key_rows,
       count(DISTINCT proper_key) FILTER (copies > 1) AS repeated_keys,
       count(DISTINCT proper_key) FILTER (variants > 1) AS conflicting_keys,
       count(*) FILTER (overlong) AS overlong_rows,
       missing_key_rows + repeated_keys + conflicting_keys + overlong_rows = 0 AS passed
FROM compared
GROUP BY entity, update_dt
