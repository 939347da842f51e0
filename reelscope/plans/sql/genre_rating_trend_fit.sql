-- genre_rating_trend_fit: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
movie_genres AS (
    SELECT b.tconst, unnest(string_split(b.genres, ',')) AS genre, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear,
           r.averageRating, r.numVotes
    FROM title_basics b JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL AND b.genres IS NOT NULL
      AND r.numVotes >= 1000
),
ys AS (
    SELECT genre, startYear, avg(averageRating) AS y FROM movie_genres
    WHERE genre IN (SELECT genre FROM movie_genres GROUP BY genre HAVING count(*) >= 500)
    GROUP BY genre, startYear
)
SELECT genre, CAST(count(*) AS BIGINT) AS years, regr_slope(y, startYear) AS slope, regr_intercept(y, startYear) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, startYear) END AS r2
FROM ys WHERE startYear IS NOT NULL AND y IS NOT NULL GROUP BY genre HAVING count(*) >= 2
