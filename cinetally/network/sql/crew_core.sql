WITH RECURSIVE degrees (nconst, core_collaborators, collaborators, leaving) USING KEY (nconst) AS (
    SELECT nconst, count(*), count(*), count(*) < 6 FROM crew_links GROUP BY nconst
    UNION ALL
    SELECT known.nconst, known.core_collaborators - count(*), known.collaborators,
        known.core_collaborators - count(*) < 6
    FROM degrees
    JOIN crew_links USING (nconst)
    JOIN recurring.degrees known ON known.nconst = collaborator
    WHERE degrees.leaving AND NOT known.leaving
    GROUP BY known.nconst, known.core_collaborators, known.collaborators
)
SELECT nconst, core_collaborators, collaborators FROM degrees WHERE NOT leaving
