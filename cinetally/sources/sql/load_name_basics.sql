SELECT * EXCLUDE (file_name, line_text, reason, field_name) FROM checked_people
WHERE reason IS NULL
