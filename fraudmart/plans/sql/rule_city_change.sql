SELECT trans_id, trans_date, card_num, terminal_city, after.id AS next_trans_id,
       after.time AS next_trans_date, after.city AS next_city
FROM {{labelled_fact}}
WHERE city_change
