SELECT DISTINCT nconst, coalesce(primary_name, '') AS name FROM name_basics ORDER BY name, nconst
