WITH crew_names AS (
    SELECT tconst,
        list(coalesce(primary_name, '') ORDER BY list_position(directors, nconst))
            FILTER (credit_role = 'director') AS director_names,
        list(coalesce(primary_name, '') ORDER BY list_position(writers, nconst))
            FILTER (credit_role = 'writer') AS writer_names
    FROM role_credits JOIN current_crew USING (tconst) JOIN current_people USING (nconst)
    GROUP BY tconst
)
SELECT tconst, title_type, primary_title, start_year, average_rating, num_votes,
    coalesce(director_names, []) AS director_names, coalesce(writer_names, []) AS writer_names
FROM current_titles
LEFT JOIN usable_ratings USING (tconst)
LEFT JOIN crew_names USING (tconst)
