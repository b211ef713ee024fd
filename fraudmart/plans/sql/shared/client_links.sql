-- Pairs of clients, in both directions, who share a passport, phone or account.
WITH holdings AS (
    SELECT *
    FROM (
        SELECT 'passport' AS kind, passport_num AS held, client_id FROM client_history
        UNION SELECT 'phone', phone, client_id FROM client_history
        UNION SELECT 'account', account_num, client FROM account_history
    )
    WHERE held != '' AND client_id IN (SELECT client_id FROM client_history)
    QUALIFY count(*) OVER (PARTITION BY kind, held) <= 50
)
SELECT DISTINCT a.client_id, b.client_id AS linked_id
FROM holdings a
JOIN holdings b USING (kind, held)
WHERE a.client_id != b.client_id
