WITH titles AS (
    SELECT *, (floor(start_year / 10) * 10)::INTEGER AS decade_start FROM current_titles
), entries AS (
    SELECT titles.*, true AS by_genre, genre FROM titles LEFT JOIN title_genres USING (tconst)
    UNION ALL
    SELECT *, false, NULL FROM titles
)
SELECT grouping(title_type) = 0 AS by_type, grouping(decade_start) = 0 AS by_decade, by_genre,
    title_type, decade_start, genre, count(*) AS title_count, avg(runtime_minutes) AS avg_runtime,
    min(runtime_minutes) AS min_runtime, max(runtime_minutes) AS max_runtime
FROM entries
GROUP BY by_genre, genre, CUBE (title_type, decade_start)
