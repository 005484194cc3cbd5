SELECT decade, genre,
    first(title ORDER BY isnan(average_rating), average_rating DESC, title) AS title
FROM (
    SELECT (start_year - 1900) // 10 AS decade, unnest(genres) AS genre,
        coalesce(primary_title, '') AS title, average_rating
    FROM title_basics JOIN title_ratings USING (tconst)
    WHERE title_type = 'movie' AND start_year BETWEEN 1900 AND 1999
)
WHERE genre IS NOT NULL
GROUP BY decade, genre
ORDER BY decade, genre
