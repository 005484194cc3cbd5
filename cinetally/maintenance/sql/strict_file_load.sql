SELECT table_name, file_name, count(*) AS line_count, count(reason) AS bad_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
    bad_lines = 0 AS accepted,
    if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM checked_lines
GROUP BY table_name, file_name
