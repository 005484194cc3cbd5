SELECT tconst, list(genre) FILTER (genre IS NOT NULL) AS genres
FROM current_titles LEFT JOIN title_genres USING (tconst)
GROUP BY tconst
