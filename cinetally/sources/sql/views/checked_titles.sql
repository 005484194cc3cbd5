WITH split AS (
    SELECT *,
        [nullif(x, '\N') FOR x IN string_split(rtrim(line_text, chr(9)), chr(9))] AS f,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS INTEGER), NULL) FOR x IN f] AS n
    FROM title_basics_tsv
)
SELECT line_no, file_name, line_text,
    f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title, f[4] AS original_title,
    n[5] AS is_adult, n[6] AS start_year, n[7] AS end_year, n[8] AS runtime_minutes,
    if(regexp_full_match(f[9], ',+'), [], string_split(rtrim(f[9], ','), ',')) AS genres,
    unnest(CASE
        WHEN len(f) <> 9 THEN ('field_count', NULL)
        WHEN f[1] IS NULL THEN ('missing_required', 'tconst')
        WHEN f[5] IS NULL THEN ('missing_required', 'is_adult')
        WHEN n[5] IS NULL THEN ('bad_number', 'is_adult')
        WHEN n[6] IS NULL AND f[6] IS NOT NULL THEN ('bad_number', 'start_year')
        WHEN n[7] IS NULL AND f[7] IS NOT NULL THEN ('bad_number', 'end_year')
        WHEN n[8] IS NULL AND f[8] IS NOT NULL THEN ('bad_number', 'runtime_minutes')
    END::STRUCT(reason VARCHAR, field_name VARCHAR))
FROM split
