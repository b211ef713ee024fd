SELECT * FROM {{mart_rows labelled_daily}}
