WITH arrivals AS (SELECT *, update_dt AS seen_through FROM {{enriched_fact}})
SELECT trans_id, trans_date, card_num, update_dt, passport_num AS passport, phone, event_type
FROM {{labelled arrivals seen_through}}
WHERE event_type IN ('1', '2')
