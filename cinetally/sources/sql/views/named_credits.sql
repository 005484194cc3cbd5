SELECT nconst, tconst, name
FROM listed_credits
JOIN (SELECT DISTINCT nconst, coalesce(primary_name, '') AS name FROM name_basics) USING (nconst)
