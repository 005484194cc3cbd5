WITH stored AS (SELECT * EXCLUDE (line_no) FROM current_titles),
delivered AS (SELECT * EXCLUDE (line_no) FROM delivered_titles),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, if(tconst IN (SELECT tconst FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE tconst NOT IN (SELECT tconst FROM changed)
