SELECT table_name, line_no, file_name, line_text, reason, field_name
FROM (
    SELECT 'title_basics' AS table_name, * FROM checked_titles
    UNION ALL BY NAME SELECT 'title_ratings' AS table_name, * FROM checked_ratings
    UNION ALL BY NAME SELECT 'title_crew' AS table_name, * FROM checked_crew
    UNION ALL BY NAME SELECT 'name_basics' AS table_name, * FROM checked_people
)
