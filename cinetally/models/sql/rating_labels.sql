SELECT tconst, average_rating FROM current_titles LEFT JOIN usable_ratings USING (tconst)
