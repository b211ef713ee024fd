SELECT * FROM {{mart_rows labelled_at_mark}} WHERE report_dt = DATE '2024-02-28'
