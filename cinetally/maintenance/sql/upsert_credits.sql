WITH delivered AS (
    SELECT * FROM checked_crew WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
), merged AS (
    SELECT tconst, unnest(directors) AS nconst, 'director' AS credit_role FROM delivered
    UNION SELECT tconst, unnest(writers), 'writer' FROM delivered
    UNION SELECT * FROM role_credits WHERE tconst NOT IN (SELECT tconst FROM delivered)
)
SELECT tconst, nconst, credit_role,
    CASE WHEN was_there AND is_there THEN 'kept' WHEN is_there THEN 'inserted' ELSE 'deleted' END
        AS outcome
FROM (SELECT *, true AS was_there FROM role_credits)
FULL JOIN (SELECT *, true AS is_there FROM merged WHERE nconst NOT IN ('', '\N'))
    USING (tconst, nconst, credit_role)
