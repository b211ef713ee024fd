SELECT c.card_num, c.account_num, a.valid_to, h.client_id,
       CASE WHEN last_name IS NOT NULL AND first_name IS NOT NULL AND patronymic IS NOT NULL
            THEN concat_ws(' ', last_name, first_name, patronymic) END AS fio,
       h.passport_num, h.phone
FROM {{live card_history}} c
LEFT JOIN {{live account_history}} a USING (account_num)
LEFT JOIN {{live client_history}} h ON h.client_id = a.client
