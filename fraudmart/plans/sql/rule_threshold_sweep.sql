SELECT rule_name, limit_minutes, count(seq_no) AS hit_count, count(DISTINCT card_num) AS card_count,
       count(fraud_verdict) AS reviewed_count, count(*) FILTER (fraud_verdict) AS confirmed_count
FROM (
    SELECT rule_name, unnest([5, 10, 20, 30, 60, 120]) AS limit_minutes
    FROM (SELECT unnest(['city_change', 'amount_guessing']) AS rule_name)
)
LEFT JOIN {{labelled_fact}} ON CASE rule_name
    WHEN 'city_change' THEN city_gap < to_minutes(limit_minutes)
    ELSE reject_span <= to_minutes(limit_minutes)
END
GROUP BY ALL
