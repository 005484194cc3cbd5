SELECT one.nconst, other.nconst AS collaborator, count(*) AS weight
FROM crew_members one
JOIN crew_members other ON one.tconst = other.tconst AND one.nconst <> other.nconst
GROUP BY ALL
