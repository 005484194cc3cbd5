SELECT start_year, title_type,
    first(title ORDER BY isnan(average_rating), average_rating DESC, title) AS title
FROM (SELECT *, coalesce(primary_title, '') AS title FROM title_basics)
JOIN title_ratings USING (tconst)
GROUP BY start_year, title_type
