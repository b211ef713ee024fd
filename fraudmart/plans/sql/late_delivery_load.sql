WITH valid AS (
    SELECT *, update_dt = DATE '2024-02-29' AND folder != (
               SELECT min(folder) FROM transaction_lines WHERE file_name = 'transactions_29022024.txt'
           ) AS late
    FROM {{checked_lines}}
    WHERE reason IS NULL AND update_dt > DATE '2024-02-28'
), appended AS (
    SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, update_dt, late
    FROM valid v
    WHERE NOT EXISTS (SELECT 1 FROM stored_transactions s WHERE s.trans_id = v.trans_id)
      AND NOT EXISTS (
          SELECT 1 FROM valid e
          WHERE e.trans_id = v.trans_id AND NOT e.late AND (v.late OR e.update_dt < v.update_dt)
      )
), loaded_sheets AS (
    SELECT *, update_dt = DATE '2024-02-29' AS late
    FROM blacklist_sheets
    WHERE update_dt <= DATE '2024-02-29' OR update_dt IN {{pending_days}}
), fact AS (
    SELECT * FROM stored_transactions UNION ALL BY NAME SELECT * EXCLUDE (late) FROM appended
), clients AS (
    SELECT * EXCLUDE (run_dt) FROM {{daily_clients}} QUALIFY run_dt = max(run_dt) OVER ()
), accounts AS (
    SELECT * EXCLUDE (run_dt) FROM {{daily_accounts}} QUALIFY run_dt = max(run_dt) OVER ()
), cards AS (
    SELECT * EXCLUDE (run_dt) FROM {{daily_cards}} QUALIFY run_dt = max(run_dt) OVER ()
), terminals AS (
    SELECT * EXCLUDE (run_dt) FROM {{daily_terminals}} QUALIFY run_dt = max(run_dt) OVER ()
), everything AS (
    SELECT *, DATE 'infinity' AS seen_through
    FROM {{enriched fact clients accounts cards terminals}}
), hits AS (
    WITH blacklist_sheets AS (FROM loaded_sheets)
    SELECT * FROM {{labelled everything seen_through}}
    WHERE event_type IS NOT NULL AND trans_day IN {{pending_days}}
)
SELECT 'transactions' AS entity, trans_id, trans_date, amt, card_num, update_dt
FROM appended
WHERE late
UNION ALL BY NAME
SELECT 'passports' AS entity, passport, entry_dt
FROM loaded_sheets s
WHERE late AND NOT EXISTS (SELECT 1 FROM loaded_sheets e WHERE e.passport = s.passport AND NOT e.late)
UNION ALL BY NAME
SELECT 'report' AS entity, trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       trans_day AS report_dt
FROM hits
