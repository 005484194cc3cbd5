SELECT * EXCLUDE (file_name, line_text, reason, field_name) FROM checked_titles
WHERE reason IS NULL
