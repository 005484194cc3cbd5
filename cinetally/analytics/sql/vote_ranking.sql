SELECT tconst, num_votes, rank() OVER (ORDER BY num_votes DESC) AS vote_rank,
    sum(num_votes) OVER (ORDER BY num_votes DESC) / sum(num_votes) OVER () AS cumulative_share
FROM current_ratings
WHERE num_votes > 0
