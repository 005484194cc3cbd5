WITH split AS (
    SELECT *,
        [nullif(x, '\N') FOR x IN string_split(rtrim(line_text, chr(9)), chr(9))] AS f,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS INTEGER), NULL) FOR x IN f] AS n,
        [if(regexp_full_match(x, ',+'), [], string_split(rtrim(x, ','), ',')) FOR x IN f] AS lists
    FROM name_basics_tsv
)
SELECT line_no, file_name, line_text,
    f[1] AS nconst, f[2] AS primary_name, n[3] AS birth_year, n[4] AS death_year,
    lists[5] AS primary_profession, lists[6] AS known_for_titles,
    unnest(CASE
        WHEN len(f) <> 6 THEN ('field_count', NULL)
        WHEN f[1] IS NULL THEN ('missing_required', 'nconst')
        WHEN n[3] IS NULL AND f[3] IS NOT NULL THEN ('bad_number', 'birth_year')
        WHEN n[4] IS NULL AND f[4] IS NOT NULL THEN ('bad_number', 'death_year')
    END::STRUCT(reason VARCHAR, field_name VARCHAR))
FROM split
