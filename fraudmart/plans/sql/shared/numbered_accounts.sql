-- An account history with each row's place among the versions of its key.
SELECT *, row_number() OVER versions AS version_no, rank() OVER versions AS version_rank
FROM $1
WINDOW versions AS (
    PARTITION BY account_num
    ORDER BY start_dt NULLS FIRST, end_dt, valid_to NULLS FIRST, client NULLS FIRST, deleted_flg
)
