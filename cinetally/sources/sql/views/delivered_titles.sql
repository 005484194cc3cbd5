SELECT * EXCLUDE (file_name, line_text, reason, field_name) FROM checked_titles
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
