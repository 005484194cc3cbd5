SELECT *,
    row_number() OVER (PARTITION BY nconst ORDER BY start_year NULLS LAST, tconst) AS credit_no
FROM (
    SELECT nconst, tconst, coalesce(primary_name, '') AS name, coalesce(primary_title, '') AS title,
        start_year,
        bool_or(credit_role = 'director') AS directed, bool_or(credit_role = 'writer') AS wrote
    FROM role_credits JOIN current_titles USING (tconst) JOIN current_people USING (nconst)
    GROUP BY ALL
)
