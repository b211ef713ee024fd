-- A history as each pending day leaves it, with that day as run_dt. Arguments as for merged.
WITH runs AS {{pending_days}},
     snapshots AS (SELECT * FROM {{$1_snapshots}} SEMI JOIN runs USING (update_dt))
SELECT runs.update_dt AS run_dt, steps.* EXCLUDE (merged_dt)
FROM {{merge_steps $2 snapshots $3 $4}} steps, runs
WHERE merged_dt = (
    SELECT ifnull(max(s.update_dt), DATE '-infinity')
    FROM snapshots s
    WHERE s.update_dt <= runs.update_dt
)
