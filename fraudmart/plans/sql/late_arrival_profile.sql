WITH delays AS (
    SELECT trans_date::DATE AS trans_day, (update_dt - trans_day)::INTEGER AS delay, amt,
           count(*) OVER (PARTITION BY trans_day ORDER BY delay) AS arrived,
           count(*) OVER (PARTITION BY trans_day) AS expected
    FROM stored_transactions
    WHERE trans_date IS NOT NULL
)
SELECT trans_day, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay = 0) AS on_time_rows, count(*) FILTER (delay > 0) AS late_rows,
       ifnull(sum(amt) FILTER (delay > 0), 0)::DECIMAL(24, 2) AS late_amt, max(delay) AS max_delay,
       min(delay) FILTER (arrived * 100 >= expected * 99) AS delay_99
FROM delays
GROUP BY trans_day
