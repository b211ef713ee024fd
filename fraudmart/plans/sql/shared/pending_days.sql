-- The business days that daily runs have yet to load.
SELECT DISTINCT update_dt FROM {{transaction_files}} WHERE update_dt > DATE '2024-02-28'
