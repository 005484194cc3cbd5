SELECT line_no,
    string_split(rtrim(line_text, chr(9)), chr(9))[2] AS rating_text, average_rating,
    string_split(rtrim(line_text, chr(9)), chr(9))[3] AS votes_text, num_votes
FROM checked_ratings
