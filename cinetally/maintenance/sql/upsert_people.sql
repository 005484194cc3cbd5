WITH stored AS (
    SELECT * EXCLUDE (line_no) FROM current_people
), changed AS (
    SELECT nconst, primary_name, birth_year, death_year, primary_profession, known_for_titles
    FROM checked_people WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY line_no DESC) = 1
    EXCEPT
    SELECT * FROM stored
)
SELECT *, if(nconst IN (SELECT nconst FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE nconst NOT IN (SELECT nconst FROM changed)
