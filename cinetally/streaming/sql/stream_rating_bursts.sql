WITH gaps AS (
    SELECT *,
        epoch(updated_at) - lag(epoch(updated_at)) OVER (
            PARTITION BY tconst ORDER BY updated_at, update_id
        ) AS gap
    FROM timely_updates
), runs AS (
    SELECT *,
        count(*) FILTER (gap > 1800) OVER (PARTITION BY tconst ORDER BY updated_at, update_id)
            AS run
    FROM gaps
)
SELECT tconst, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS update_count,
    last(num_votes::BIGINT ORDER BY updated_at, update_id)
        - first(num_votes ORDER BY updated_at, update_id) AS vote_change
FROM runs
GROUP BY tconst, run
HAVING update_count >= 5
