SELECT line_no, f[1] AS nconst, f[2] AS primary_name, f[3] AS birth_year, f[4] AS death_year,
    f[5] AS primary_profession, f[6] AS known_for_titles
FROM (
    SELECT line_no,
        if(regexp_full_match(line_text, '\t+'), [],
            [nullif(x, '\N') FOR x IN string_split(rtrim(line_text, chr(9)), chr(9))]) AS f
    FROM name_basics_tsv
)
