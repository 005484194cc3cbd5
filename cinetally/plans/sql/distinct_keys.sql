SELECT DISTINCT tconst FROM title_basics
WHERE title_type = 'movie' AND start_year BETWEEN 2010 AND 2021
