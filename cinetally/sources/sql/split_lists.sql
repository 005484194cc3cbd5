SELECT line_no, f[1] AS tconst, lists[2] AS directors, lists[3] AS writers
FROM (
    SELECT line_no,
        if(regexp_full_match(line_text, '\t+'), [],
            string_split(rtrim(line_text, chr(9)), chr(9))) AS f,
        [
            if(regexp_full_match(x, ',+'), [], string_split(rtrim(nullif(x, '\N'), ','), ','))
            FOR x IN f
        ] AS lists
    FROM title_crew_tsv
)
