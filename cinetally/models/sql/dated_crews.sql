SELECT current_crew.*, start_year FROM current_crew JOIN current_titles USING (tconst)
WHERE start_year IS NOT NULL
