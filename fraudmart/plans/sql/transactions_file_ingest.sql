SELECT * EXCLUDE (line_text, reason) FROM {{checked_lines}} WHERE reason IS NULL
