SELECT * FROM (
    SELECT tconst, unnest(directors) AS nconst, 'director' AS credit_role FROM current_crew
    UNION
    SELECT tconst, unnest(writers), 'writer' FROM current_crew
)
WHERE nconst NOT IN ('', '\N')
