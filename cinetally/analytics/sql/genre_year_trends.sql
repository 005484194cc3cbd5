WITH movies AS (
    SELECT *, count(*) OVER (PARTITION BY start_year) AS year_total FROM current_titles
    WHERE title_type = 'movie' AND start_year IS NOT NULL
), entries AS (
    SELECT * FROM movies JOIN title_genres USING (tconst)
)
SELECT cell.genre, cell.start_year,
    count(*) FILTER (entries.start_year = cell.start_year) AS movie_count,
    movie_count / cell.year_total AS year_share,
    movie_count - count(*) FILTER (entries.start_year = cell.start_year - 1) AS count_change,
    avg(runtime_minutes) AS avg_runtime_5y
FROM (SELECT DISTINCT genre, start_year, year_total FROM entries) cell
JOIN entries
    ON entries.genre = cell.genre AND cell.start_year - entries.start_year BETWEEN 0 AND 4
GROUP BY cell.genre, cell.start_year, cell.year_total
