-- Card snapshots in the warehouse's terms.
SELECT trim(card_num, ' ') AS card_num, trim(account, ' ') AS account_num, create_dt, update_dt
FROM card_extracts
