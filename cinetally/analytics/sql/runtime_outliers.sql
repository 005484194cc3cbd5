WITH ordered AS (
    SELECT tconst, title_type, runtime_minutes,
        row_number() OVER (PARTITION BY title_type ORDER BY runtime_minutes) AS place,
        count(*) OVER (PARTITION BY title_type) AS n
    FROM current_titles
    WHERE title_type IS NOT NULL AND runtime_minutes IS NOT NULL
), quartiles AS (
    SELECT title_type,
        max(runtime_minutes) FILTER (place = ceil(n / 4)) AS lower_quartile,
        max(runtime_minutes) FILTER (place = ceil(3 * n / 4)) AS upper_quartile,
        upper_quartile::BIGINT - lower_quartile AS spread
    FROM ordered
    GROUP BY title_type
)
SELECT tconst, title_type, runtime_minutes, lower_quartile, upper_quartile
FROM ordered JOIN quartiles USING (title_type)
WHERE runtime_minutes NOT BETWEEN lower_quartile - 3 * spread AND upper_quartile + 3 * spread
