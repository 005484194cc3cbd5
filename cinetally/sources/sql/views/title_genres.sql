SELECT DISTINCT tconst, genre
FROM (SELECT tconst, unnest(genres) AS genre FROM current_titles)
WHERE genre NOT IN ('', '\N')
