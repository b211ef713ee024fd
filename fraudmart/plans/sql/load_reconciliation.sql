SELECT folder, file_name, update_dt, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'bad') AS bad_lines,
       count(*) FILTER (outcome = 'known') AS known_lines,
       count(*) FILTER (outcome = 'appended') AS appended_lines,
       ifnull(sum(amt) FILTER (outcome = 'appended'), 0)::DECIMAL(24, 2) AS appended_amt
FROM {{transaction_files}}
LEFT JOIN {{pending_lines}} USING (folder, file_name, update_dt)
WHERE update_dt > DATE '2024-02-28'
GROUP BY ALL
