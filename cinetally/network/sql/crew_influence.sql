WITH RECURSIVE flows AS (
    SELECT nconst, collaborator, weight / sum(weight) OVER (PARTITION BY nconst) AS share,
        count(DISTINCT nconst) OVER () AS people
    FROM crew_links
), ranks (iteration, nconst, influence) AS (
    SELECT DISTINCT 0, nconst, 1 / people FROM flows
    UNION ALL
    SELECT iteration + 1, collaborator, 0.15 / people + 0.85 * sum(influence * share)
    FROM ranks JOIN flows USING (nconst)
    WHERE iteration < 20
    GROUP BY iteration, collaborator, people
)
SELECT nconst, influence FROM ranks WHERE iteration = 20
