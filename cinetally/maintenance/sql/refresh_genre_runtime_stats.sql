WITH states AS (
    SELECT false AS is_after, * FROM current_titles
    UNION ALL SELECT true, * FROM delivered_titles
    UNION ALL SELECT true, * FROM current_titles ANTI JOIN delivered_titles USING (tconst)
)
SELECT genre,
    count(*) FILTER (NOT is_after) AS count_before,
    count(*) FILTER (is_after) AS count_after,
    (avg(runtime_minutes) FILTER (is_after))::FLOAT AS avg_runtime,
    min(runtime_minutes) FILTER (is_after) AS min_runtime,
    max(runtime_minutes) FILTER (is_after) AS max_runtime
FROM (SELECT is_after, runtime_minutes, unnest(genres) AS genre FROM states)
WHERE genre IS NOT NULL AND runtime_minutes IS NOT NULL
GROUP BY genre
