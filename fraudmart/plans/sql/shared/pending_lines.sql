-- The lines of the files after the mark, each marked as bad, known or appended.
WITH lines AS (SELECT * FROM {{checked_lines}} WHERE update_dt > DATE '2024-02-28')
SELECT *, CASE
    WHEN reason IS NOT NULL THEN 'bad'
    WHEN trans_id IN (SELECT trans_id FROM stored_transactions) THEN 'known'
    WHEN EXISTS (
        SELECT 1 FROM lines e
        WHERE e.reason IS NULL AND e.trans_id = l.trans_id AND e.update_dt < l.update_dt
    ) THEN 'known'
    ELSE 'appended'
END AS outcome
FROM lines l
