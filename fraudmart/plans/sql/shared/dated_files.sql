-- Each distinct file of a table, with its feed and day if its name is a feed's.
SELECT folder, file_name,
       if(file_dt IS NULL, NULL, regexp_extract(file_name, '(.*)_', 1)) AS feed, file_dt
FROM (
    SELECT DISTINCT folder, file_name, CASE
        WHEN regexp_full_match(
            file_name, 'transactions_\d{8}\.txt|(terminals|passport_blacklist)_\d{8}\.xlsx'
        ) AND NOT contains(file_name, '0000.')
        THEN try_strptime(regexp_extract(file_name, '\d{8}'), '%d%m%Y')::DATE
    END AS file_dt
    FROM $1
)
