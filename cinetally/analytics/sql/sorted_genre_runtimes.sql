SELECT genre, list(runtime_minutes ORDER BY runtime_minutes) AS runtimes
FROM (SELECT unnest(genres) AS genre, runtime_minutes FROM title_basics)
WHERE genre IS NOT NULL AND runtime_minutes IS NOT NULL
GROUP BY genre
ORDER BY genre
