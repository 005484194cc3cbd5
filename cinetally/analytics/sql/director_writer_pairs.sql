SELECT directing.nconst AS director_id, writing.nconst AS writer_id, count(*) AS movie_count,
    min(start_year) AS first_year, max(start_year) AS last_year, avg(average_rating) AS mean_rating
FROM current_titles
JOIN role_credits directing USING (tconst)
JOIN role_credits writing USING (tconst)
LEFT JOIN usable_ratings USING (tconst)
WHERE title_type = 'movie' AND directing.credit_role = 'director' AND writing.credit_role = 'writer'
    AND directing.nconst <> writing.nconst
GROUP BY director_id, writer_id
HAVING movie_count >= 2
