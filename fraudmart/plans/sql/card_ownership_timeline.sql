WITH days AS (
    SELECT start_dt AS day FROM card_history UNION SELECT start_dt FROM account_history
), states AS (
    SELECT card_num, day, account_num, a.client AS client_id,
           lag([account_num, a.client]) OVER (PARTITION BY card_num ORDER BY day) AS before
    FROM {{in_force cards card_history card_num}} c
    LEFT JOIN {{in_force accounts account_history account_num}} a USING (account_num, day)
    JOIN (SELECT card_num, min(start_dt) AS issued FROM card_history GROUP BY ALL) USING (card_num)
    WHERE day BETWEEN issued AND DATE '2999-12-31'
)
SELECT card_num, day AS start_dt,
       lead(day - 1, 1, DATE '2999-12-31') OVER (PARTITION BY card_num ORDER BY day) AS end_dt,
       account_num, client_id
FROM states
WHERE before IS DISTINCT FROM [account_num, client_id]
