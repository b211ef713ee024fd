-- A terminal history with each row's place among the versions of its key.
SELECT *, row_number() OVER versions AS version_no, rank() OVER versions AS version_rank
FROM $1
WINDOW versions AS (
    PARTITION BY terminal_id
    ORDER BY start_dt NULLS FIRST, end_dt, terminal_type NULLS FIRST, terminal_city NULLS FIRST,
             terminal_address NULLS FIRST, deleted_flg
)
