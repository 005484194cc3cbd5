SELECT 'title_basics' AS table_name, count(*) AS row_count FROM title_basics
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'title_crew', count(*) FROM title_crew
UNION ALL SELECT 'name_basics', count(*) FROM name_basics
