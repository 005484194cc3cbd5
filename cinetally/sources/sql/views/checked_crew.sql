WITH split AS (
    SELECT *,
        [nullif(x, '\N') FOR x IN string_split(rtrim(line_text, chr(9)), chr(9))] AS f,
        [if(regexp_full_match(x, ',+'), [], string_split(rtrim(x, ','), ',')) FOR x IN f] AS lists
    FROM title_crew_tsv
)
SELECT line_no, file_name, line_text, f[1] AS tconst, lists[2] AS directors, lists[3] AS writers,
    unnest(CASE
        WHEN len(f) <> 3 THEN ('field_count', NULL)
        WHEN f[1] IS NULL THEN ('missing_required', 'tconst')
    END::STRUCT(reason VARCHAR, field_name VARCHAR))
FROM split
