SELECT * FROM title_basics WHERE title_type = 'movie' AND start_year BETWEEN 1990 AND 2018
