WITH RECURSIVE reached (nconst, distance, via_nconst) USING KEY (nconst) AS (
    (
        SELECT nconst, 0, NULL::VARCHAR FROM crew_members
        GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1
    )
    UNION ALL
    SELECT collaborator, min(distance) + 1, min(nconst)
    FROM reached JOIN crew_links USING (nconst)
    WHERE collaborator NOT IN (SELECT nconst FROM recurring.reached)
    GROUP BY collaborator
)
SELECT * FROM (SELECT DISTINCT nconst FROM crew_members) LEFT JOIN reached USING (nconst)
