SELECT line_no, tconst, title_type, primary_title, start_year FROM title_basics
WHERE tconst IN (SELECT tconst FROM acclaimed_ratings)
