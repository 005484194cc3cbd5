SELECT to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS hour_start, genre,
    count(*) AS update_count, count(DISTINCT tconst) AS title_count
FROM timely_updates LEFT JOIN title_genres USING (tconst)
GROUP BY hour_start, genre
