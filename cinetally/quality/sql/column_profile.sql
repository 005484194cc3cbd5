SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count,
    min_measure, max_measure
FROM (
    SELECT 'title_basics', 'tconst', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT tconst AS v, len(v)::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'title_type', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT title_type AS v, len(v)::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'primary_title', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT primary_title AS v, len(v)::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'original_title', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT original_title AS v, len(v)::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'is_adult', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT is_adult AS v, v::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'start_year', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT start_year AS v, v::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'end_year', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT end_year AS v, v::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'runtime_minutes', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT runtime_minutes AS v, v::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_basics', 'genres', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT genres AS v, len(v)::DOUBLE AS m FROM title_basics)
    UNION ALL
    SELECT 'title_ratings', 'tconst', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT tconst AS v, len(v)::DOUBLE AS m FROM title_ratings)
    UNION ALL
    SELECT 'title_ratings', 'average_rating', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT average_rating AS v, nullif(v, 'NaN')::DOUBLE AS m FROM title_ratings)
    UNION ALL
    SELECT 'title_ratings', 'num_votes', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT num_votes AS v, v::DOUBLE AS m FROM title_ratings)
    UNION ALL
    SELECT 'title_crew', 'tconst', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT tconst AS v, len(v)::DOUBLE AS m FROM title_crew)
    UNION ALL
    SELECT 'title_crew', 'directors', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT directors AS v, len(v)::DOUBLE AS m FROM title_crew)
    UNION ALL
    SELECT 'title_crew', 'writers', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT writers AS v, len(v)::DOUBLE AS m FROM title_crew)
    UNION ALL
    SELECT 'name_basics', 'nconst', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT nconst AS v, len(v)::DOUBLE AS m FROM name_basics)
    UNION ALL
    SELECT 'name_basics', 'primary_name', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT primary_name AS v, len(v)::DOUBLE AS m FROM name_basics)
    UNION ALL
    SELECT 'name_basics', 'birth_year', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT birth_year AS v, v::DOUBLE AS m FROM name_basics)
    UNION ALL
    SELECT 'name_basics', 'death_year', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT death_year AS v, v::DOUBLE AS m FROM name_basics)
    UNION ALL
    SELECT 'name_basics', 'primary_profession',
        count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT primary_profession AS v, len(v)::DOUBLE AS m FROM name_basics)
    UNION ALL
    SELECT 'name_basics', 'known_for_titles', count(*), count(v), count(DISTINCT v), min(m), max(m)
    FROM (SELECT known_for_titles AS v, len(v)::DOUBLE AS m FROM name_basics)
) columns (table_name, column_name, row_count, filled, distinct_count, min_measure, max_measure)
