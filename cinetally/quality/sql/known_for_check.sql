SELECT nconst, tconst,
    CASE
        WHEN tconst NOT IN (SELECT tconst FROM title_basics) THEN 'unknown_title'
        WHEN (tconst, nconst) IN (SELECT (tconst, nconst) FROM crew_members) THEN 'credited'
        WHEN tconst NOT IN (SELECT tconst FROM crew_members) THEN 'no_crew'
        ELSE 'not_credited'
    END AS finding
FROM (SELECT DISTINCT nconst, unnest(known_for_titles) AS tconst FROM current_people)
WHERE tconst NOT IN ('', '\N')
