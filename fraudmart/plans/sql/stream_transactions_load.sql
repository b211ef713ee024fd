SELECT * FROM {{transactions_load}}
