WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY tconst) AS size FROM crew_members
), pairs AS (
    SELECT one.tconst, other.tconst AS related_tconst, count(*)::INTEGER AS shared_people,
        shared_people / (one.size + other.size - shared_people) AS similarity
    FROM seats one JOIN seats other ON one.nconst = other.nconst AND one.tconst <> other.tconst
    GROUP BY one.tconst, other.tconst, one.size, other.size
    HAVING shared_people >= 2
)
SELECT tconst,
    row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, related_tconst)::INTEGER
        AS place,
    related_tconst, shared_people, similarity
FROM pairs
QUALIFY place <= 5
