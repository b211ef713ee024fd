-- A history after its last snapshot. Arguments: the entity, then as for merge_steps.
WITH snapshots AS {{$1_snapshots}}
SELECT * EXCLUDE (merged_dt)
FROM {{merge_steps $2 snapshots $3 $4}}
QUALIFY merged_dt = max(merged_dt) OVER ()
