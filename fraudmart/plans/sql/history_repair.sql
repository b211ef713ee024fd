WITH dated AS (
    SELECT * REPLACE (ifnull(start_dt, DATE '1800-01-01') AS start_dt)
    FROM client_history
    WHERE client_id IS NOT NULL
), kept AS (
    SELECT * EXCLUDE (version_no, version_rank),
           (last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
            phone, deleted_flg) AS state
    FROM {{numbered_clients dated}}
    QUALIFY version_no = max(version_no) OVER (PARTITION BY client_id, start_dt)
), changed AS (
    SELECT * EXCLUDE (state)
    FROM kept
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_id ORDER BY start_dt)
)
SELECT * REPLACE (
    lead(start_dt - 1, 1, DATE '2999-12-31') OVER (PARTITION BY client_id ORDER BY start_dt)
    AS end_dt
)
FROM changed
