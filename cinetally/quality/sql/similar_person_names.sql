WITH named AS (
    SELECT nconst, birth_year,
        regexp_replace(trim(lower(primary_name), ' '), ' +', ' ', 'g') AS name
    FROM current_people
    WHERE name <> ''
), pairs AS (
    -- levenshtein() counts bytes, so the names are compared by code point from both ends.
    SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, a.birth_year, a.name = b.name AS same,
        greatest(len(a.name), len(b.name)) AS longest,
        list_position([a.name[i] = b.name[i] FOR i IN range(1, longest + 1)], false) - 1 AS head,
        list_position([a.name[-i] = b.name[-i] FOR i IN range(1, longest + 1)], false) - 1 AS tail
    FROM named a JOIN named b ON a.birth_year = b.birth_year AND a.nconst < b.nconst
    WHERE abs(len(a.name) - len(b.name)) <= 1
)
SELECT nconst_a, nconst_b, birth_year, if(same, 0, 1) AS distance
FROM pairs
WHERE same OR head + tail >= longest - 1
