-- A history after the snapshot of the day that follows the mark. Arguments as for merged.
WITH snapshots AS (SELECT * FROM {{$1_snapshots}} WHERE update_dt = DATE '2024-02-29')
SELECT * EXCLUDE (merged_dt)
FROM {{merge_steps $2 snapshots $3 $4}}
QUALIFY merged_dt = max(merged_dt) OVER ()
