WITH years AS (
    SELECT DISTINCT nconst, start_year FROM crew_members JOIN current_titles USING (tconst)
    WHERE start_year IS NOT NULL
), streaks AS (
    SELECT nconst, min(start_year) AS first_year, count(*)::INTEGER AS length,
        min(start_year) - 1 - lag(max(start_year)) OVER (PARTITION BY nconst ORDER BY streak)
            AS pause
    FROM (
        SELECT *, start_year - row_number() OVER (PARTITION BY nconst ORDER BY start_year) AS streak
        FROM years
    )
    GROUP BY nconst, streak
)
SELECT nconst, sum(length)::INTEGER AS active_years, max(length) AS longest_streak,
    first(first_year ORDER BY length DESC, first_year) AS streak_start,
    coalesce(max(pause), 0) AS longest_break
FROM streaks
GROUP BY nconst
