SELECT nconst AS director_id, ARRAY(
    SELECT nconst FROM role_credits WHERE credit_role = 'writer' AND nconst <> directors.nconst
    EXCEPT
    SELECT collaborator FROM crew_links WHERE nconst = directors.nconst
) AS writers
FROM (SELECT DISTINCT nconst FROM role_credits WHERE credit_role = 'director') directors
