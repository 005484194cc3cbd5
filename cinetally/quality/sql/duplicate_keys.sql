WITH records AS (
    SELECT 'title_basics' AS table_name, tconst AS record_id, line_no, dense_rank() OVER (
        ORDER BY title_type, primary_title, original_title, is_adult, start_year, end_year,
            runtime_minutes, genres
    ) AS version
    FROM title_basics
    UNION ALL
    SELECT 'title_ratings', tconst, line_no, dense_rank() OVER (ORDER BY average_rating, num_votes)
    FROM title_ratings
    UNION ALL
    SELECT 'title_crew', tconst, line_no, dense_rank() OVER (ORDER BY directors, writers)
    FROM title_crew
    UNION ALL
    SELECT 'name_basics', nconst, line_no, dense_rank() OVER (
        ORDER BY primary_name, birth_year, death_year, primary_profession, known_for_titles
    )
    FROM name_basics
)
SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT version) AS version_count,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM records
GROUP BY table_name, record_id
HAVING row_count > 1
