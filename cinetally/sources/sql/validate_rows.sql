SELECT table_name, line_no, line_text, reason, field_name FROM checked_lines
WHERE reason IS NOT NULL
