-- genre_decade_counts: DuckDB statement of what the query returns.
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
      AND r.numVotes >= 0
),
r AS (SELECT genre, CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, averageRating FROM movie_genres WHERE startYear IS NOT NULL)
SELECT 'genre_decade' AS level, genre, decade, CAST(count(*) AS BIGINT) AS movies, avg(averageRating) AS avgRating FROM r GROUP BY genre, decade
UNION ALL SELECT 'genre', genre, NULL, CAST(count(*) AS BIGINT), avg(averageRating) FROM r GROUP BY genre
UNION ALL SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), avg(averageRating) FROM r
