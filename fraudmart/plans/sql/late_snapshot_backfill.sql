WITH punctual AS (
    SELECT * FROM {{terminals_snapshots}} WHERE update_dt != DATE '2024-03-01'
), uncorrected AS (
    SELECT * EXCLUDE (merged_dt)
    FROM {{merge_steps terminal_history punctual terminal_id
           terminal_type,terminal_city,terminal_address}}
    QUALIFY merged_dt = max(merged_dt) OVER ()
), corrected AS {{terminals_history_merge}}
SELECT 'removed' AS correction, * FROM (FROM uncorrected EXCEPT ALL FROM corrected)
UNION ALL
SELECT 'added', * FROM (FROM corrected EXCEPT ALL FROM uncorrected)
