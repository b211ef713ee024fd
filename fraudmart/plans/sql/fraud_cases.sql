WITH hits AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date) AS gap
    FROM {{labelled_fact}}
    WHERE event_type IS NOT NULL AND client_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (epoch(gap) > 86400) OVER (
        PARTITION BY client_id ORDER BY trans_date
    ) AS case_no
    FROM hits
)
SELECT client_id, min(trans_date) AS case_start, max(trans_date) AS case_end, count(*) AS hit_count,
       count(DISTINCT card_num) AS card_count,
       string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types,
       ifnull(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(24, 2) AS amt_at_risk
FROM numbered
GROUP BY client_id, case_no
