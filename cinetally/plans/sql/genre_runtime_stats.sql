SELECT genre, avg(runtime_minutes)::FLOAT AS avg_runtime,
    min(runtime_minutes) AS min_runtime, max(runtime_minutes) AS max_runtime
FROM (SELECT unnest(genres) AS genre, runtime_minutes FROM title_basics)
WHERE genre IS NOT NULL AND runtime_minutes IS NOT NULL
GROUP BY genre
ORDER BY genre
