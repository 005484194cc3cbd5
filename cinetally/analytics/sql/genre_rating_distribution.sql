SELECT genre, count(*) AS title_count, sum(num_votes)::BIGINT AS total_votes,
    avg(average_rating) AS mean_rating,
    sum(average_rating::DOUBLE * num_votes) / sum(num_votes) AS weighted_rating,
    stddev_pop(average_rating) AS stddev_rating,
    median(average_rating::DOUBLE) AS median_rating
FROM title_genres JOIN usable_ratings USING (tconst)
WHERE num_votes > 0
GROUP BY genre
