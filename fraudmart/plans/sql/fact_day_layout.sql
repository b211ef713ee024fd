SELECT update_dt, trans_date::DATE AS trans_day, count(*) AS row_count,
       ifnull(sum(amt), 0)::DECIMAL(24, 2) AS amt_sum, count(DISTINCT card_num) AS card_count
FROM stored_transactions
GROUP BY ALL
