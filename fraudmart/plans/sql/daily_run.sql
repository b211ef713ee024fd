SELECT *
FROM {{daily_backlog_run}}
WHERE report_dt = (SELECT min(update_dt) FROM {{pending_days}})
