SELECT * FROM (SELECT line_no, tconst, unnest(genres) AS genre FROM title_basics)
WHERE genre IS NOT NULL
