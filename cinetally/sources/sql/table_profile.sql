SELECT table_name, count(line_no) AS row_count, arg_min(line_text, line_no) AS first_row
FROM (
    VALUES (1, 'title_basics'), (2, 'title_ratings'), (3, 'title_crew'), (4, 'name_basics')
) inputs (place, table_name)
LEFT JOIN (SELECT * FROM checked_lines WHERE reason IS NULL) USING (table_name)
GROUP BY place, table_name
ORDER BY place
