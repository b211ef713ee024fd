SELECT terminal_city,
       row_number() OVER (
           PARTITION BY terminal_city ORDER BY count(event_type) DESC, count(*), terminal
       )::INTEGER AS city_rank,
       terminal, count(event_type) AS hit_count, count(*) AS transaction_count,
       count(event_type) / count(*) AS hit_share
FROM {{labelled_fact}}
WHERE terminal_city IS NOT NULL
GROUP BY terminal_city, terminal
HAVING hit_count > 0
QUALIFY city_rank <= 5
