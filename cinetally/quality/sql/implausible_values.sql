WITH lists AS (
    SELECT 'title_basics' AS table_name, line_no, tconst AS record_id, genres AS items
    FROM title_basics
    UNION ALL
    SELECT 'title_crew', line_no, tconst, unnest([directors, writers]) FROM title_crew
    UNION ALL
    SELECT 'name_basics', line_no, nconst, unnest([primary_profession, known_for_titles])
    FROM name_basics
)
SELECT table_name, line_no, 'bad_list_element' AS rule_name, record_id FROM lists
WHERE list_has_any(items, ['', '\N']) OR list_unique(items) < len(items)
UNION
SELECT 'title_basics', line_no, 'end_before_start', tconst FROM title_basics
WHERE end_year < start_year
UNION
SELECT 'title_basics', line_no, 'runtime_not_positive', tconst FROM title_basics
WHERE runtime_minutes <= 0
UNION
SELECT 'title_basics', line_no, 'bad_adult_flag', tconst FROM title_basics
WHERE is_adult NOT IN (0, 1)
UNION
SELECT 'title_ratings', line_no, 'rating_out_of_range', tconst FROM title_ratings
WHERE isnan(average_rating) OR average_rating < 1 OR average_rating > 10
UNION
SELECT 'title_ratings', line_no, 'votes_not_positive', tconst FROM title_ratings
WHERE num_votes <= 0
UNION
SELECT 'name_basics', line_no, 'death_before_birth', nconst FROM name_basics
WHERE death_year < birth_year
