-- The transactions of the pending days as their own run judges them. Each run gets its own copy of
-- the warehouse, kept apart from the others by putting the run's day in front of every key.
WITH fact AS (
    SELECT t.* EXCLUDE (stored) REPLACE (
               run_dt || card_num AS card_num, run_dt || terminal AS terminal
           ), run_dt
    FROM (
        SELECT *, true AS stored FROM stored_transactions
        UNION ALL BY NAME {{transactions_load}}
    ) t
    JOIN (SELECT update_dt AS run_dt FROM {{pending_days}}) ON stored OR update_dt <= run_dt
), clients AS (
    SELECT * REPLACE (run_dt || client_id AS client_id) FROM {{daily_clients}}
), accounts AS (
    SELECT * REPLACE (run_dt || account_num AS account_num, run_dt || client AS client)
    FROM {{daily_accounts}}
), cards AS (
    SELECT * REPLACE (run_dt || card_num AS card_num, run_dt || account_num AS account_num)
    FROM {{daily_cards}}
), terminals AS (
    SELECT * REPLACE (run_dt || terminal_id AS terminal_id) FROM {{daily_terminals}}
), visible AS {{enriched fact clients accounts cards terminals}}
SELECT * FROM {{labelled visible run_dt}} WHERE trans_day = run_dt
