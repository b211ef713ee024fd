SELECT * FROM {{accounts_history_merge}}
