-- Each transaction with every combination of versions, and the combination's place on the card.
SELECT t.*, trans_date::DATE AS trans_day, p.terminal_city, c.account_num, a.valid_to,
       a.client AS client_id, h.passport_num, h.passport_valid_to, h.phone,
       CASE WHEN h.last_name IS NOT NULL AND h.first_name IS NOT NULL AND h.patronymic IS NOT NULL
            THEN concat_ws(' ', h.last_name, h.first_name, h.patronymic) END AS fio,
       p.start_dt AS terminal_start_dt, c.start_dt AS card_start_dt,
       a.start_dt AS account_start_dt, h.start_dt AS client_start_dt,
       row_number() OVER (
           PARTITION BY t.card_num
           ORDER BY trans_date, trans_id, amt, oper_type, oper_result, terminal, update_dt,
                    fraud_verdict, p.version_rank, c.version_rank, a.version_rank, h.version_rank
       ) AS seq_no
FROM stored_transactions t
LEFT JOIN {{numbered_terminals terminal_history}} p ON p.terminal_id = t.terminal
LEFT JOIN {{numbered_cards card_history}} c USING (card_num)
LEFT JOIN {{numbered_accounts account_history}} a USING (account_num)
LEFT JOIN {{numbered_clients client_history}} h ON h.client_id = a.client
