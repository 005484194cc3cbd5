SELECT row_number() OVER (ORDER BY score DESC, tconst)::INTEGER AS place, *
FROM (
    SELECT tconst, coalesce(primary_title, '') AS title, num_votes,
        (num_votes * average_rating::DOUBLE + 25000 * avg(average_rating) OVER ())
            / (num_votes::BIGINT + 25000) AS score
    FROM current_titles JOIN usable_ratings USING (tconst)
    WHERE title_type = 'movie' AND num_votes > 0
)
QUALIFY place <= 250
