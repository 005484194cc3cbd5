SELECT nconst, list(genres) AS titles
FROM crew_members
JOIN (SELECT tconst, list(genre) AS genres FROM title_genres GROUP BY tconst) USING (tconst)
GROUP BY nconst
HAVING count(*) >= 3
ORDER BY nconst
