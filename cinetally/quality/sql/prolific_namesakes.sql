WITH credits AS (
    SELECT DISTINCT name, nconst, tconst
    FROM named_credits JOIN title_basics USING (tconst)
    WHERE title_type = 'movie' AND start_year BETWEEN 2010 AND 2021
), shared_names AS (
    SELECT name, count(DISTINCT tconst) AS name_movie_count FROM credits
    GROUP BY name
    HAVING count(DISTINCT nconst) >= 2 AND name_movie_count >= 2
)
SELECT name, nconst, count(*) AS person_movie_count, name_movie_count
FROM credits JOIN shared_names USING (name)
GROUP BY ALL
