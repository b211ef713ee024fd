SELECT trans_id, card_num, trans_date,
       count(*) FILTER (oper_result = 'REJECT') OVER minutes_20 AS rejects_20m,
       count(*) OVER hour_1 AS count_1h,
       ifnull(sum(amt) OVER hour_1, 0)::DECIMAL(24, 2) AS amt_1h,
       count(*) OVER hours_24 AS count_24h,
       ifnull(sum(amt) OVER hours_24, 0)::DECIMAL(24, 2) AS amt_24h
FROM stored_transactions
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY epoch_us(trans_date)),
       minutes_20 AS (card RANGE 1199999999 PRECEDING),
       hour_1 AS (card RANGE 3599999999 PRECEDING),
       hours_24 AS (card RANGE 86399999999 PRECEDING)
