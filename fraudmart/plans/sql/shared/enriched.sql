-- Each transaction with the versions in force on its day, and its place on the card.
-- Arguments: the transactions and the client, account, card and terminal histories.
WITH days AS (SELECT DISTINCT trans_date::DATE AS day FROM $1)
SELECT t.*, trans_date::DATE AS trans_day,
       row_number() OVER (
           PARTITION BY t.card_num
           ORDER BY trans_date, trans_id, amt, oper_type, oper_result, terminal, update_dt,
                    fraud_verdict
       ) AS seq_no,
       p.terminal_type, p.terminal_city, c.account_num, a.valid_to, a.client AS client_id,
       h.passport_num, h.passport_valid_to, h.phone,
       CASE WHEN h.last_name IS NOT NULL AND h.first_name IS NOT NULL AND h.patronymic IS NOT NULL
            THEN concat_ws(' ', h.last_name, h.first_name, h.patronymic) END AS fio,
       p.deleted_flg AS terminal_flag, c.deleted_flg AS card_flag,
       a.deleted_flg AS account_flag, h.deleted_flg AS client_flag
FROM $1 t
LEFT JOIN {{in_force terminals $5 terminal_id}} p
       ON p.terminal_id = t.terminal AND p.day = trans_date::DATE
LEFT JOIN {{in_force cards $4 card_num}} c ON c.card_num = t.card_num AND c.day = trans_date::DATE
LEFT JOIN {{in_force accounts $3 account_num}} a ON a.account_num = c.account_num AND a.day = c.day
LEFT JOIN {{in_force clients $2 client_id}} h ON h.client_id = a.client AND h.day = a.day
