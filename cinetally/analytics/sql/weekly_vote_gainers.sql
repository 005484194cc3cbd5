WITH closings AS (
    SELECT tconst, date_trunc('week', make_timestamp(epoch_us(updated_at)))::DATE AS week_start,
        last(num_votes ORDER BY updated_at, update_id)::BIGINT AS votes
    FROM rating_updates
    GROUP BY ALL
), gains AS (
    SELECT *, votes - lag(votes) OVER (PARTITION BY tconst ORDER BY week_start) AS vote_gain
    FROM closings
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY vote_gain DESC, tconst)::INTEGER AS place,
    tconst, vote_gain, primary_title
FROM gains LEFT JOIN current_titles USING (tconst)
WHERE vote_gain > 0
QUALIFY place <= 20
