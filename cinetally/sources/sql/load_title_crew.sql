SELECT line_no, tconst, directors, writers FROM checked_crew WHERE reason IS NULL
