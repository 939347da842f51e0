-- Every dump counted in full.
WITH movies AS (
    SELECT DISTINCT dumpDate, tconst, genres,
           CASE WHEN regexp_full_match(trim(startYear), '[+-]?[0-9]+') THEN CAST(trim(startYear) AS INT) END AS startYear,
           CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN CAST(trim(averageRating) AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN CAST(trim(numVotes) AS BIGINT) END AS votes
    FROM title_dumps
    WHERE titleType = 'movie' AND startYear IS NOT NULL AND genres IS NOT NULL AND averageRating IS NOT NULL
), items AS (
    SELECT dumpDate, unnest(string_split(genres, ',')) AS genre, startYear, rating, votes FROM movies WHERE votes >= 1000
)
SELECT dumpDate, genre, startYear, avg(rating) AS yearAvgRating, count(*) AS numMovies, avg(votes) AS avgVotes,
       sum(count(*)) OVER (PARTITION BY dumpDate, genre) >= 500 AS eligible
FROM items
GROUP BY dumpDate, genre, startYear
