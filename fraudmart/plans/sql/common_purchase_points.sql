WITH visits AS (
    SELECT *, min(trans_date) FILTER (fraud_verdict) OVER (PARTITION BY card_num) AS fraud_at
    FROM stored_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
)
SELECT terminal,
       count(DISTINCT card_num) FILTER (
           trans_date < fraud_at AND trans_date >= fraud_at - INTERVAL 14 DAY
       ) AS victim_cards,
       count(DISTINCT card_num) AS all_cards,
       victim_cards / all_cards AS victim_share
FROM visits
WHERE terminal IS NOT NULL
GROUP BY terminal
HAVING victim_cards >= 2
