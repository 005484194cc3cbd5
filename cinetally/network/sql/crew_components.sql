WITH RECURSIVE labels (nconst, component_id) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, nconst FROM crew_members
    UNION ALL
    SELECT collaborator, min(labels.component_id)
    FROM labels
    JOIN crew_links USING (nconst)
    JOIN recurring.labels known ON known.nconst = collaborator
    WHERE labels.component_id < known.component_id
    GROUP BY collaborator
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
