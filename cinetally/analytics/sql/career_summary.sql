WITH credits AS (
    SELECT nconst, tconst, start_year, average_rating,
        bool_or(credit_role = 'director') AS directed, bool_or(credit_role = 'writer') AS wrote
    FROM role_credits JOIN current_titles USING (tconst) LEFT JOIN usable_ratings USING (tconst)
    GROUP BY ALL
)
SELECT nconst, primary_name, count(tconst) AS title_count,
    count(*) FILTER (directed) AS directed_count, count(*) FILTER (wrote) AS written_count,
    min(start_year) AS first_year, max(start_year) AS last_year, avg(average_rating) AS mean_rating,
    first(tconst ORDER BY average_rating DESC, tconst) FILTER (average_rating IS NOT NULL)
        AS best_tconst
FROM current_people LEFT JOIN credits USING (nconst)
GROUP BY nconst, primary_name
