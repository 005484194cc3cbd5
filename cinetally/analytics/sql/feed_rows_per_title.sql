SELECT tconst, count(*) AS row_count FROM rating_updates GROUP BY tconst
