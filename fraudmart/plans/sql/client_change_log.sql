WITH fields AS (
    SELECT client_id, version_no, start_dt,
           unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
                   'passport_valid_to', 'phone', 'deleted_flg']) AS field_name,
           unnest([last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
                   passport_valid_to::VARCHAR, phone, deleted_flg]) AS content
    FROM {{numbered_clients client_history}}
)
SELECT client_id, b.version_no::INTEGER AS version_no, field_name, b.start_dt AS changed_on,
       a.content AS old_value, b.content AS new_value
FROM fields a
JOIN fields b USING (client_id, field_name)
WHERE b.version_no = a.version_no + 1 AND a.content IS DISTINCT FROM b.content
