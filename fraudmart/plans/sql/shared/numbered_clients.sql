-- A client history with each row's place among the versions of its key.
SELECT *, row_number() OVER versions AS version_no, rank() OVER versions AS version_rank
FROM $1
WINDOW versions AS (
    PARTITION BY client_id
    ORDER BY start_dt NULLS FIRST, end_dt, last_name NULLS FIRST, first_name NULLS FIRST,
             patronymic NULLS FIRST, date_of_birth NULLS FIRST, passport_num NULLS FIRST,
             passport_valid_to NULLS FIRST, phone NULLS FIRST, deleted_flg
)
