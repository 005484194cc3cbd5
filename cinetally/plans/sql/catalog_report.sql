WITH titles AS (
    SELECT *, coalesce(primary_title, '') AS title FROM checked_titles WHERE reason IS NULL
), rated_movies AS (
    SELECT titles.*, average_rating, num_votes
    FROM titles JOIN checked_ratings ratings USING (tconst)
    WHERE ratings.reason IS NULL AND title_type = 'movie'
), credits AS (
    SELECT tconst, unnest(coalesce(directors, []) || coalesce(writers, [])) AS nconst
    FROM checked_crew WHERE reason IS NULL
), sections AS (
    SELECT 'table_profile' AS section, table_name, count(line_no) AS row_count,
        arg_min(line_text, line_no) AS first_row
    FROM (VALUES ('title_basics'), ('title_ratings'), ('title_crew'), ('name_basics'))
        inputs (table_name)
    LEFT JOIN (SELECT * FROM checked_lines WHERE reason IS NULL) USING (table_name)
    GROUP BY table_name

    UNION ALL BY NAME
    SELECT 'genre_runtime_stats' AS section, genre, avg(runtime_minutes)::FLOAT AS avg_runtime,
        min(runtime_minutes) AS min_runtime, max(runtime_minutes) AS max_runtime
    FROM (SELECT unnest(genres) AS genre, runtime_minutes FROM titles)
    WHERE runtime_minutes IS NOT NULL
    GROUP BY genre

    UNION ALL BY NAME
    SELECT 'acclaimed_movies' AS section, title FROM rated_movies
    WHERE start_year BETWEEN 1990 AND 2018
        AND average_rating >= 7.5 AND NOT isnan(average_rating) AND num_votes >= 500000

    UNION ALL BY NAME
    SELECT 'best_movie_by_decade_genre' AS section, (start_year - 1900) // 10 AS decade, genre,
        first(title ORDER BY isnan(average_rating), average_rating DESC, title) AS title
    FROM (SELECT *, unnest(genres) AS genre FROM rated_movies)
    WHERE start_year BETWEEN 1900 AND 1999
    GROUP BY decade, genre

    UNION ALL BY NAME
    SELECT 'prolific_crew' AS section, coalesce(primary_name, '') AS name,
        count(DISTINCT tconst)::INTEGER AS movie_count
    FROM titles JOIN credits USING (tconst) JOIN checked_people people USING (nconst)
    WHERE people.reason IS NULL AND title_type = 'movie' AND start_year BETWEEN 2010 AND 2021
    GROUP BY name
    HAVING movie_count >= 2
)
SELECT section, table_name, row_count, first_row, genre, avg_runtime, min_runtime, max_runtime,
    decade, title, name, movie_count
FROM sections
