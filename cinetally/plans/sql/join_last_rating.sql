SELECT title_basics.line_no, tconst, primary_title, average_rating, num_votes
FROM title_basics JOIN current_ratings USING (tconst)
