SELECT genre, (floor(start_year / 10) * 10)::INTEGER AS decade_start,
    count(DISTINCT nconst) AS people
FROM current_titles JOIN title_genres USING (tconst) JOIN crew_members USING (tconst)
WHERE start_year IS NOT NULL
GROUP BY genre, ROLLUP (decade_start)
