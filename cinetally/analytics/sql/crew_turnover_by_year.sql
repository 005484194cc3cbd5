WITH years AS (
    SELECT DISTINCT nconst, start_year FROM crew_members JOIN current_titles USING (tconst)
    WHERE start_year IS NOT NULL
), careers AS (
    SELECT min(start_year) AS first_year, max(start_year) AS last_year FROM years GROUP BY nconst
)
SELECT start_year, active_people, count(*) FILTER (first_year = start_year) AS debuts,
    count(*) FILTER (last_year = start_year) AS exits, count(*) AS in_career
FROM (SELECT start_year, count(*) AS active_people FROM years GROUP BY start_year)
JOIN careers ON start_year BETWEEN first_year AND last_year
GROUP BY start_year, active_people
