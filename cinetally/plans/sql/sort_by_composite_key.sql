SELECT trunc((start_year - 1900) / 10)::INTEGER AS decade, genre, line_no, tconst
FROM (SELECT *, unnest(genres) AS genre FROM title_basics)
WHERE genre IS NOT NULL
ORDER BY decade NULLS FIRST, genre, line_no
