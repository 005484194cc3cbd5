SELECT line_no, tconst, start_year, trunc((start_year - 1900) / 10)::INTEGER AS decade
FROM title_basics
