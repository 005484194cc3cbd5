WITH RECURSIVE subsets AS (
    SELECT tconst, [genre] AS genres FROM title_genres
    UNION ALL
    SELECT tconst, list_append(genres, genre)
    FROM subsets JOIN title_genres USING (tconst)
    WHERE genre > genres[-1]
), support AS (
    SELECT genres, count(*) AS titles FROM subsets GROUP BY genres
), total AS (
    SELECT count(DISTINCT tconst) AS n FROM title_genres
), rules AS (
    SELECT titles, consequent, [genre FOR genre IN genres IF genre <> consequent] AS others
    FROM (SELECT *, unnest(genres) AS consequent FROM support)
    WHERE 200 * titles >= (SELECT n FROM total)
)
SELECT array_to_string(others, ',') AS antecedent, consequent, rules.titles AS title_count,
    rules.titles / given.titles AS confidence,
    confidence / (single.titles / (SELECT n FROM total)) AS lift
FROM rules
JOIN support given ON given.genres = others
JOIN support single ON single.genres = [consequent]
WHERE 5 * rules.titles >= given.titles
