SELECT * FROM {{transactions_file_ingest}}
