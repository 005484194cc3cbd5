SELECT * FROM title_crew
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) = 1
