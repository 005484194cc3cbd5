SELECT update_id, tconst, updated_at, if(acclaimed, 'entered', 'left') AS direction
FROM (
    SELECT *, average_rating >= 7.5 AND num_votes >= 500000 AS acclaimed FROM timely_updates
    WHERE average_rating BETWEEN 1 AND 10 AND NOT isnan(average_rating)
)
QUALIFY acclaimed <> lag(acclaimed) OVER (PARTITION BY tconst ORDER BY updated_at, update_id)
