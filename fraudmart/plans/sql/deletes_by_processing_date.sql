WITH present AS (
    SELECT card_num FROM {{cards_snapshots}} QUALIFY update_dt = max(update_dt) OVER ()
), vanished AS (
    SELECT *
    FROM {{live card_history}} ANTI JOIN present USING (card_num)
    WHERE card_num != '' AND EXISTS (FROM present)
)
SELECT * REPLACE (DATE '2024-03-04' AS end_dt)
FROM vanished
WHERE (DATE '2024-03-04' < start_dt) IS NOT TRUE
UNION ALL
SELECT * REPLACE (DATE '2024-03-05' AS start_dt, '1' AS deleted_flg) FROM vanished
