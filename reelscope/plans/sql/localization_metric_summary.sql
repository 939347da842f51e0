-- localization_metric_summary: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
),
loc_keys AS (
    SELECT DISTINCT titleId AS tconst FROM title_akas WHERE region = 'FR' AND isOriginalTitle = '0'
),
localized AS (
    SELECT b.tconst, b.primaryTitle, b.genres, c.director, r.averageRating
    FROM title_basics b
    JOIN director_credits c ON b.tconst = c.tconst
    JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.genres IS NOT NULL AND b.tconst IN (SELECT tconst FROM loc_keys)
),
floors AS (
    SELECT c.director, min(r.averageRating) AS minRating
    FROM title_basics b
    JOIN director_credits c ON b.tconst = c.tconst
    JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.genres IS NOT NULL AND NOT contains(b.genres, 'Drama')
    GROUP BY c.director
),
genre_rows AS (
    SELECT l.primaryTitle, unnest(string_split(l.genres, ',')) AS genre, l.averageRating, f.minRating
    FROM localized l JOIN floors f ON l.director = f.director
),
share AS (
    SELECT CAST(ROUND(CAST(100.0 * (count(*) FILTER (WHERE genre = 'Drama' AND minRating >= 6)) / NULLIF(count(*) FILTER (WHERE genre = 'Drama'), 0) AS DECIMAL(20,9)), 2) AS DOUBLE) AS dramaPercentage
    FROM genre_rows
)
SELECT 'dramaPercentage' AS metric, dramaPercentage AS value FROM share
