WITH listed AS (
    SELECT 'name_basics.known_for_titles' AS source_column, 'title' AS kind, line_no,
        unnest(known_for_titles) AS missing_id
    FROM name_basics
    UNION SELECT 'title_crew.directors', 'person', line_no, unnest(directors) FROM title_crew
    UNION SELECT 'title_crew.writers', 'person', line_no, unnest(writers) FROM title_crew
), mentions AS (
    SELECT * FROM listed WHERE missing_id NOT IN ('', '\N')
    UNION ALL SELECT 'title_ratings.tconst', 'title', line_no, tconst FROM title_ratings
    UNION ALL SELECT 'title_crew.tconst', 'title', line_no, tconst FROM title_crew
), known AS (
    SELECT 'title' AS kind, tconst AS missing_id FROM title_basics
    UNION ALL SELECT 'person', nconst FROM name_basics
)
SELECT source_column, missing_id, count(*) AS row_count
FROM mentions ANTI JOIN known USING (kind, missing_id)
GROUP BY source_column, missing_id
