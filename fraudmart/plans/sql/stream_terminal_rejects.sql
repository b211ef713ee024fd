SELECT terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS attempt_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       ifnull(sum(amt) FILTER (oper_result = 'REJECT'), 0)::DECIMAL(24, 2) AS rejected_amt
FROM stored_transactions
WHERE terminal IS NOT NULL AND update_dt - trans_date::DATE <= 2
GROUP BY ALL
HAVING reject_count >= 3
