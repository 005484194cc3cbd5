SELECT tconst, title_type, primary_title, start_year, runtime_minutes, genres FROM title_basics
