-- A history before and after each snapshot, with the snapshot's day as merged_dt.
-- Arguments: the history, the snapshots, the key, the tracked columns.
WITH RECURSIVE calendar AS (
    SELECT update_dt AS day, lag(update_dt, 1, DATE '-infinity') OVER (ORDER BY day) AS merged_dt
    FROM (SELECT DISTINCT update_dt FROM $2)
), delivered AS (
    SELECT *, to_json(row($4)) AS tracked, count(*) OVER (PARTITION BY update_dt, $3) = 1 AS usable
    FROM (SELECT DISTINCT * FROM $2 WHERE $3 != '')
), steps AS (
    -- The row without a flag keeps the recursion going through an empty history.
    SELECT * FROM (
        SELECT DATE '-infinity' AS merged_dt, * FROM $1
        UNION ALL BY NAME SELECT DATE '-infinity' AS merged_dt
    )
    UNION ALL
    SELECT * FROM (
        WITH before AS (
            SELECT steps.* REPLACE (day AS merged_dt) FROM steps JOIN calendar USING (merged_dt)
        ), starting AS (
            SELECT d.*
            FROM delivered d
            WHERE usable AND update_dt IN (SELECT merged_dt FROM before)
              AND NOT EXISTS (
                  SELECT 1 FROM {{live before}} b
                  WHERE b.$3 = d.$3 AND to_json(row($4)) = d.tracked
              )
        ), fates AS (
            SELECT *, CASE
                WHEN end_dt != DATE '2999-12-31' OR ifnull($3, '') = '' THEN 'stays'
                WHEN $3 IN (SELECT $3 FROM starting) THEN 'replaced'
                WHEN deleted_flg = '0' AND NOT EXISTS (
                    SELECT 1 FROM delivered d WHERE d.$3 = b.$3 AND d.update_dt = b.merged_dt
                ) THEN 'deleted'
                ELSE 'stays'
            END AS fate
            FROM before b
        )
        SELECT * EXCLUDE (fate) FROM fates WHERE fate = 'stays'
        UNION ALL BY NAME
        SELECT * EXCLUDE (fate) REPLACE (merged_dt - 1 AS end_dt)
        FROM fates
        WHERE fate != 'stays' AND (merged_dt - 1 < start_dt) IS NOT TRUE
        UNION ALL BY NAME
        SELECT * EXCLUDE (fate) REPLACE (merged_dt AS start_dt, '1' AS deleted_flg)
        FROM fates
        WHERE fate = 'deleted'
        UNION ALL BY NAME
        SELECT * EXCLUDE (create_dt, update_dt, tracked, usable), update_dt AS merged_dt,
               if(EXISTS (SELECT 1 FROM before b WHERE b.$3 = s.$3), update_dt,
                  ifnull(create_dt, update_dt)) AS start_dt,
               DATE '2999-12-31' AS end_dt, '0' AS deleted_flg
        FROM starting s
    )
)
SELECT * FROM steps WHERE deleted_flg IS NOT NULL
