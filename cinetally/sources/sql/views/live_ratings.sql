SELECT tconst, average_rating, num_votes, updated_at
FROM (
    SELECT * FROM rating_updates
    WHERE average_rating BETWEEN 1 AND 10 AND NOT isnan(average_rating)
    UNION ALL BY NAME
    SELECT * FROM current_ratings
)
QUALIFY row_number() OVER (
    PARTITION BY tconst ORDER BY updated_at DESC NULLS LAST, update_id DESC
) = 1
