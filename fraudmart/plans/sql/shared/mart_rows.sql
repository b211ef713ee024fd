-- The flagged ones of some labelled rows, in the columns of the mart.
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       trans_day AS report_dt
FROM {{$1}}
WHERE event_type IS NOT NULL
