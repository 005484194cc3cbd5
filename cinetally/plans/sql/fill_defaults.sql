SELECT line_no, tconst, coalesce(primary_title, '') AS title, coalesce(genres, []) AS genres
FROM title_basics
