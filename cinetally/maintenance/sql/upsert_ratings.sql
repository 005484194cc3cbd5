WITH stored AS (
    SELECT * EXCLUDE (line_no) FROM current_ratings
), changed AS (
    SELECT tconst, average_rating, num_votes FROM checked_ratings WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
    EXCEPT
    SELECT * FROM stored
)
SELECT *, if(tconst IN (SELECT tconst FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE tconst NOT IN (SELECT tconst FROM changed)
