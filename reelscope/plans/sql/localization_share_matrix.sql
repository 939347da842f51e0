-- localization_share_matrix: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
),
pairs AS (
    SELECT b.tconst, b.genres, c.director, r.averageRating
    FROM title_basics b JOIN director_credits c ON b.tconst = c.tconst JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.genres IS NOT NULL
),
keys AS (
    SELECT DISTINCT region, titleId AS tconst FROM title_akas
    WHERE region IS NOT NULL AND region <> '' AND isOriginalTitle = '0'
),
loc AS (
    SELECT k.region, p.director, unnest(string_split(p.genres, ',')) AS genre
    FROM pairs p JOIN keys k ON p.tconst = k.tconst
),
floors AS (
    SELECT n.director, n.genre, min(p.averageRating) AS minRating
    FROM (SELECT DISTINCT director, genre FROM loc) n JOIN pairs p ON n.director = p.director
    WHERE NOT contains(p.genres, n.genre)
    GROUP BY n.director, n.genre
)
SELECT l.region, l.genre, CAST(count(*) AS BIGINT) AS denominator,
       CAST(ROUND(CAST(100.0 * (count(*) FILTER (WHERE f.minRating >= 6)) / count(*) AS DECIMAL(20,9)), 2) AS DOUBLE) AS sharePercentage
FROM loc l JOIN floors f ON l.director = f.director AND l.genre = f.genre
GROUP BY l.region, l.genre
