-- Every non-empty data line of the transaction files, typed, with its first fault if it has one.
WITH split AS (
    SELECT *, [
        if(length(f) > 1 AND f LIKE '"%"', f[2:-2], f) FOR f IN string_split(line_text, ';')
    ] AS fields
    FROM transaction_lines
    JOIN {{transaction_files}} USING (folder, file_name)
), bound AS (
    SELECT l.*,
           list_sort(h.fields) IS NOT DISTINCT FROM [
               'amount', 'card_num', 'oper_result', 'oper_type', 'terminal', 'transaction_date',
               'transaction_id'
           ] AS has_header,
           nullif(l.fields[list_position(h.fields, 'transaction_id')], '') AS trans_id,
           nullif(l.fields[list_position(h.fields, 'transaction_date')], '') AS time_text,
           nullif(l.fields[list_position(h.fields, 'amount')], '') AS amount_text,
           nullif(l.fields[list_position(h.fields, 'card_num')], '') AS card_num,
           nullif(l.fields[list_position(h.fields, 'oper_type')], '') AS oper_type,
           nullif(l.fields[list_position(h.fields, 'oper_result')], '') AS oper_result,
           nullif(l.fields[list_position(h.fields, 'terminal')], '') AS terminal
    FROM split l
    LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (folder, file_name)
    WHERE l.line_no > 1 AND l.line_text != ''
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                     ) AND time_text NOT LIKE '0000%'
                THEN try_cast(time_text[:19] AS TIMESTAMP)
                     + to_seconds(regexp_matches(time_text, '\.[5-9]')::INTEGER)
           END AS trans_date,
           CASE WHEN regexp_full_match(amount_text, '-?\d+([.,]\d+)?')
                THEN try_cast(
                    round(try_cast(
                        regexp_extract(replace(amount_text, ',', '.'), '-?\d+(\.\d{1,3})?')
                        AS DECIMAL(37, 3)
                    ), 2) AS DECIMAL(14, 2)
                )
           END AS amt
    FROM bound
)
SELECT folder, file_name, line_no, trans_id, trans_date, amt, card_num, oper_type, oper_result,
       terminal, update_dt, line_text, CASE
    WHEN NOT has_header THEN 'header'
    WHEN len(fields) != 7 THEN 'field_count'
    WHEN time_text IS NOT NULL AND trans_date IS NULL THEN 'time'
    WHEN amount_text IS NOT NULL AND amt IS NULL THEN 'amount'
    WHEN length(card_num) > 25
      OR greatest(length(trans_id), length(oper_type), length(oper_result), length(terminal)) > 20
        THEN 'length'
END AS reason
FROM typed
