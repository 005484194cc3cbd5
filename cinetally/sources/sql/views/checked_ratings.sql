WITH split AS (
    SELECT *, [nullif(x, '\N') FOR x IN string_split(rtrim(line_text, chr(9)), chr(9))] AS f
    FROM title_ratings_tsv
), typed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(f[2], ' *[+-]?(NaN|Infinity) *') THEN try_cast(f[2] AS FLOAT)
            WHEN regexp_full_match(f[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]? *')
                THEN try_cast(rtrim(f[2], ' fFdD') AS FLOAT)
        END AS average_rating,
        if(regexp_full_match(f[3], '[+-]?[0-9]+'), try_cast(f[3] AS INTEGER), NULL) AS num_votes
    FROM split
)
SELECT line_no, file_name, line_text, f[1] AS tconst, average_rating, num_votes,
    unnest(CASE
        WHEN len(f) <> 3 THEN ('field_count', NULL)
        WHEN f[1] IS NULL THEN ('missing_required', 'tconst')
        WHEN f[2] IS NULL THEN ('missing_required', 'average_rating')
        WHEN average_rating IS NULL THEN ('bad_number', 'average_rating')
        WHEN f[3] IS NULL THEN ('missing_required', 'num_votes')
        WHEN num_votes IS NULL THEN ('bad_number', 'num_votes')
    END::STRUCT(reason VARCHAR, field_name VARCHAR))
FROM typed
