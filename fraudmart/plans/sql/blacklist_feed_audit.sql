WITH sheets AS (
    SELECT update_dt,
           lag(update_dt) OVER (PARTITION BY last_day(update_dt) ORDER BY update_dt) AS previous_dt
    FROM (SELECT DISTINCT update_dt FROM blacklist_sheets)
), entries AS (
    SELECT update_dt AS sheet_dt, passport, min(entry_dt) AS entry_dt
    FROM blacklist_sheets
    WHERE passport IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT update_dt, n.sheet_dt IS NOT NULL AS listed, o.sheet_dt IS NOT NULL AS was_listed,
           n.entry_dt IS DISTINCT FROM o.entry_dt AS differs
    FROM (SELECT * FROM sheets JOIN entries ON sheet_dt = update_dt) n
    FULL JOIN (SELECT * FROM sheets JOIN entries ON sheet_dt = previous_dt) o
    USING (update_dt, passport)
)
SELECT update_dt, count(*) FILTER (listed) AS listed_count,
       count(*) FILTER (NOT was_listed) AS added_count,
       count(*) FILTER (NOT listed) AS dropped_count,
       count(*) FILTER (listed AND was_listed AND differs) AS redated_count
FROM sheets
LEFT JOIN compared USING (update_dt)
GROUP BY update_dt
