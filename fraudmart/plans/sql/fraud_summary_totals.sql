SELECT trans_day AS report_dt, event_type, count(*) AS hit_count,
       count(DISTINCT passport_num) AS passport_count,
       ifnull(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(24, 2) AS amt_at_risk
FROM (SELECT * FROM {{labelled_fact}} WHERE event_type IS NOT NULL)
GROUP BY CUBE (trans_day, event_type)
HAVING count(*) > 0
