WITH documents AS (
    SELECT *, count(*) OVER () AS total, avg(len(words)) OVER () AS mean_words
    FROM (
        SELECT tconst, primary_title,
            regexp_extract_all(lower(primary_title), '[\p{L}\p{M}\p{N}]+') AS words
        FROM current_titles
    )
    WHERE len(words) > 0
), hits AS (
    SELECT tconst, primary_title, word, total, len(words) / mean_words AS length, count(*) AS f
    FROM (SELECT *, unnest(words) AS word FROM documents)
    WHERE word IN ('last', 'night', 'return')
    GROUP BY ALL
), scores AS (
    SELECT tconst, primary_title,
        sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length)))
            AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM hits)
    GROUP BY tconst, primary_title
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, tconst)::INTEGER AS place, * FROM scores
QUALIFY place <= 100
