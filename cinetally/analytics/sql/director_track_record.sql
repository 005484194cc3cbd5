SELECT tconst, nconst, start_year, count(*) OVER earlier AS earlier_titles,
    avg(average_rating) OVER earlier AS earlier_mean_rating,
    start_year - max(start_year) OVER earlier AS years_since_previous
FROM role_credits JOIN current_titles USING (tconst) LEFT JOIN usable_ratings USING (tconst)
WHERE credit_role = 'director' AND start_year IS NOT NULL
WINDOW earlier AS (
    PARTITION BY nconst ORDER BY start_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
