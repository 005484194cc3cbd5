SELECT decade_start, genre,
    row_number() OVER (
        PARTITION BY decade_start, genre ORDER BY average_rating DESC, title, tconst
    )::INTEGER AS place,
    tconst, title, average_rating
FROM (
    SELECT (floor(start_year / 10) * 10)::INTEGER AS decade_start, genre, tconst,
        coalesce(primary_title, '') AS title, average_rating
    FROM current_titles JOIN usable_ratings USING (tconst) JOIN title_genres USING (tconst)
    WHERE title_type = 'movie' AND start_year IS NOT NULL AND num_votes >= 100
)
QUALIFY place <= 10
