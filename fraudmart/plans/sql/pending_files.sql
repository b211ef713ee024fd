SELECT *, CASE
    WHEN feed IS NULL THEN 'ignored'
    WHEN file_dt <= DATE '2024-02-28' THEN 'loaded'
    WHEN file_dt = min(file_dt) FILTER (file_dt > DATE '2024-02-28') OVER (PARTITION BY feed)
        THEN 'next'
    ELSE 'waiting'
END AS status
FROM ({{dated_files transaction_lines}} UNION {{dated_files branch_workbooks}})
