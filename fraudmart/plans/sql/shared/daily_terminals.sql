-- The terminal history after each pending day.
SELECT *
FROM {{daily_history terminals terminal_history terminal_id
       terminal_type,terminal_city,terminal_address}}
