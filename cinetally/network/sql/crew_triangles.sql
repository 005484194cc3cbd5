WITH degrees AS (
    SELECT nconst, count(collaborator) AS collaborators
    FROM (SELECT DISTINCT nconst FROM crew_members) LEFT JOIN crew_links USING (nconst)
    GROUP BY nconst
), corners AS (
    SELECT one.nconst, count(*) AS closed
    FROM crew_links one
    JOIN crew_links other ON one.nconst = other.nconst AND one.collaborator < other.collaborator
    JOIN crew_links base
        ON base.nconst = one.collaborator AND base.collaborator = other.collaborator
    GROUP BY one.nconst
)
SELECT nconst, collaborators, coalesce(closed, 0) AS triangles,
    2 * triangles / nullif(collaborators * (collaborators - 1), 0) AS clustering
FROM degrees LEFT JOIN corners USING (nconst)
