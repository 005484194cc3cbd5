SELECT * FROM title_basics ORDER BY line_no LIMIT 1
