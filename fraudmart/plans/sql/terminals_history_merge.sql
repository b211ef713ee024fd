SELECT *
FROM {{merged terminals terminal_history terminal_id terminal_type,terminal_city,terminal_address}}
