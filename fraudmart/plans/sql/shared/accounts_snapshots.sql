-- Account snapshots in the warehouse's terms.
SELECT trim(account, ' ') AS account_num, * EXCLUDE (account) FROM account_extracts
