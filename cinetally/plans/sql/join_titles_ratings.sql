SELECT title_basics.line_no, title_ratings.line_no AS rating_line_no, tconst, primary_title,
    average_rating, num_votes
FROM title_basics JOIN title_ratings USING (tconst)
