-- director_genre_specialists: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
rows AS (
    SELECT b.tconst, c.director, r.averageRating, list_distinct(string_split(b.genres, ',')) AS gs
    FROM title_basics b
    JOIN clean_ratings r ON b.tconst = r.tconst
    JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director FROM title_crew WHERE directors IS NOT NULL) c
      ON b.tconst = c.tconst
    WHERE b.titleType = 'movie' AND b.genres IS NOT NULL AND r.numVotes >= 1000 AND c.director <> ''
),
totals AS (SELECT director, count(*) AS n, sum(averageRating) AS s, count(averageRating) AS k FROM rows GROUP BY director),
inside AS (
    SELECT director, genre, count(*) AS inGenre, sum(averageRating) AS si, count(averageRating) AS ki
    FROM (SELECT director, averageRating, unnest(gs) AS genre FROM rows) GROUP BY director, genre
),
j AS (
    SELECT i.director, i.genre, CAST(i.inGenre AS BIGINT) AS inGenre, CAST(t.n - i.inGenre AS BIGINT) AS outsideGenre,
           i.si / i.ki AS im, (t.s - i.si) / NULLIF(t.k - i.ki, 0) AS om
    FROM inside i JOIN totals t ON i.director = t.director
)
SELECT director, genre, inGenre, outsideGenre, CAST(ROUND(CAST(im AS DECIMAL(20,9)), 2) AS DOUBLE) AS genreAvg, CAST(ROUND(CAST(om AS DECIMAL(20,9)), 2) AS DOUBLE) AS outsideAvg, CAST(ROUND(CAST(im - om AS DECIMAL(20,9)), 2) AS DOUBLE) AS lift
FROM j WHERE inGenre >= 5 AND outsideGenre >= 3 AND CAST(ROUND(CAST(im - om AS DECIMAL(20,9)), 2) AS DOUBLE) >= 0.5
