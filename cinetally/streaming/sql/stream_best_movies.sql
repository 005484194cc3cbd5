SELECT (start_year - 1900) // 10 AS decade, genre, tconst, coalesce(primary_title, '') AS title,
    average_rating
FROM current_titles JOIN title_genres USING (tconst) JOIN live_ratings USING (tconst)
WHERE title_type = 'movie' AND start_year BETWEEN 1900 AND 1999
    AND average_rating BETWEEN 1 AND 10 AND NOT isnan(average_rating)
QUALIFY row_number() OVER (
    PARTITION BY decade, genre ORDER BY average_rating DESC, title, tconst
) = 1
