SELECT genre,
    list([1, (start_year - 2000) / 10, runtime_minutes / 60, log10(num_votes), average_rating])
        AS movies
FROM current_titles JOIN usable_ratings USING (tconst) JOIN title_genres USING (tconst)
WHERE title_type = 'movie' AND start_year IS NOT NULL AND runtime_minutes > 0 AND num_votes > 0
GROUP BY genre
HAVING count(*) >= 10
ORDER BY genre
