SELECT DISTINCT *
FROM (
    SELECT 'passport' AS document_kind, client_id, passport_num AS document_num,
           passport_valid_to AS valid_to,
           (SELECT count(DISTINCT card_num)
            FROM {{live card_history}} JOIN {{live account_history}} USING (account_num)
            WHERE client = client_id) AS card_count
    FROM {{live client_history}}
    UNION ALL
    SELECT 'contract', client, account_num, valid_to,
           (SELECT count(DISTINCT card_num)
            FROM {{live card_history}} c
            WHERE c.account_num = a.account_num)
    FROM {{live account_history}} a
)
WHERE valid_to BETWEEN DATE '2024-02-29' AND DATE '2024-03-29'
