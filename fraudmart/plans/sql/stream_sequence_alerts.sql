WITH counted AS (
    SELECT *, DATE 'infinity' AS seen_through
    FROM {{enriched_fact}}
    WHERE update_dt - trans_day <= 2
), verdicts AS (SELECT * FROM {{labelled counted seen_through}})
SELECT trans_id, trans_date, card_num, '3' AS event_type FROM verdicts WHERE city_change
UNION ALL
SELECT trans_id, trans_date, card_num, '4' FROM verdicts WHERE amount_guessing
