SELECT coalesce(primary_title, '') AS title
FROM title_basics JOIN acclaimed_ratings USING (tconst)
WHERE title_type = 'movie' AND start_year BETWEEN 1990 AND 2018
