-- The transaction files and their days.
SELECT folder, file_name, file_dt AS update_dt
FROM {{dated_files transaction_lines}}
WHERE feed = 'transactions'
