-- Terminal snapshots in the warehouse's terms.
SELECT * EXCLUDE (update_dt), NULL::DATE AS create_dt, update_dt FROM terminal_sheets
