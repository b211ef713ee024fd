SELECT report_dt, event_type,
       row_number() OVER (stratum ORDER BY sha256(trans_id))::INTEGER AS draw_no,
       trans_id, count(*) OVER stratum AS stratum_size
FROM (
    SELECT DISTINCT trans_day AS report_dt, event_type, trans_id
    FROM {{labelled_fact}}
    WHERE event_type IS NOT NULL AND trans_id IS NOT NULL
)
WINDOW stratum AS (PARTITION BY report_dt, event_type)
QUALIFY draw_no <= 5
