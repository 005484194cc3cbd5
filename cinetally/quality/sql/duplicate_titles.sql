SELECT tconst, match_title, min(tconst) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM (
    SELECT *, regexp_replace(trim(lower(primary_title), ' '), ' +', ' ', 'g') AS match_title
    FROM current_titles
)
WHERE title_type IS NOT NULL AND start_year IS NOT NULL AND match_title <> ''
WINDOW alike AS (PARTITION BY match_title, title_type, start_year)
QUALIFY group_size >= 2
