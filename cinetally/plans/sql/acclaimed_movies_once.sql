SELECT line_no, tconst, coalesce(primary_title, '') AS title
FROM title_basics
WHERE title_type = 'movie' AND start_year BETWEEN 1990 AND 2018
    AND tconst IN (SELECT tconst FROM acclaimed_ratings)
