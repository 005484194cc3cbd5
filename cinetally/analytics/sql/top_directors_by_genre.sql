WITH records AS (
    SELECT genre, nconst, count(*) AS movie_count, avg(average_rating) AS mean_rating
    FROM current_titles
    JOIN usable_ratings USING (tconst)
    JOIN title_genres USING (tconst)
    JOIN role_credits USING (tconst)
    WHERE title_type = 'movie' AND credit_role = 'director'
    GROUP BY genre, nconst
    HAVING movie_count >= 3
)
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY round(mean_rating, 4) DESC, movie_count DESC, nconst
    )::INTEGER AS place,
    nconst, primary_name, movie_count, mean_rating
FROM records LEFT JOIN current_people USING (nconst)
QUALIFY place <= 10
