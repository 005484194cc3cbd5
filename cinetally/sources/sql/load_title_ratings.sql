SELECT line_no, tconst, average_rating, num_votes FROM checked_ratings WHERE reason IS NULL
