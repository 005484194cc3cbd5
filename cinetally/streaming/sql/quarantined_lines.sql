SELECT table_name, file_name, line_no, line_text, reason, field_name FROM checked_lines
WHERE table_name = 'title_basics' AND reason IS NOT NULL
