SELECT tconst, average_rating, num_votes FROM current_ratings
WHERE average_rating BETWEEN 1 AND 10 AND NOT isnan(average_rating)
