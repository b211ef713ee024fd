SELECT * REPLACE (if(end_dt >= DATE '2024-01-31', DATE '2999-12-31', end_dt) AS end_dt)
FROM account_history
WHERE (start_dt > DATE '2024-01-31') IS NOT TRUE
