WITH instants AS (
    SELECT * FROM rating_updates
    WHERE average_rating BETWEEN 1 AND 10 AND NOT isnan(average_rating)
    QUALIFY row_number() OVER (PARTITION BY tconst, updated_at ORDER BY update_id DESC) = 1
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY tconst ORDER BY updated_at)
        - row_number() OVER (PARTITION BY tconst, average_rating ORDER BY updated_at) AS run
    FROM instants
)
SELECT tconst, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY tconst ORDER BY min(updated_at)) AS valid_to,
    average_rating,
    arg_min(num_votes, updated_at) AS first_votes,
    arg_max(num_votes, updated_at) AS last_votes
FROM runs
GROUP BY tconst, average_rating, run
