SELECT * FROM title_ratings
WHERE average_rating >= 7.5 AND NOT isnan(average_rating) AND num_votes >= 500000
