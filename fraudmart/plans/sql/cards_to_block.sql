WITH clients AS {{after_next_day clients client_history client_id
                  last_name,first_name,patronymic,passport_num,passport_valid_to,phone}},
accounts AS {{after_next_day accounts account_history account_num valid_to,client}},
cards AS {{after_next_day cards card_history card_num account_num}},
trials AS (
    SELECT * FROM stored_transactions WHERE false
    UNION ALL BY NAME
    SELECT DISTINCT card_num, TIMESTAMP '2024-02-29 12:00:00' AS trans_date FROM cards
), holders AS {{enriched trials clients accounts cards terminal_history}}
SELECT card_num, reason, account_num, client_id, fio, phone
FROM (
    SELECT *, unnest(['expired_passport', 'blacklisted_passport', 'expired_contract']) AS reason,
           unnest([expired_passport, blacklisted, expired_contract]) AS applies
    FROM {{labelled holders trans_day}}
)
WHERE applies AND card_flag = '0'
