SELECT name, count(DISTINCT tconst)::INTEGER AS movie_count
FROM named_credits JOIN title_basics USING (tconst)
WHERE title_type = 'movie' AND start_year BETWEEN 2010 AND 2021
GROUP BY name
HAVING movie_count >= 2
ORDER BY name
