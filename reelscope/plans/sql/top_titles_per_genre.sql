-- top_titles_per_genre: DuckDB statement of what the query returns.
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
one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre, tconst ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST) AS rn FROM movie_genres) WHERE rn = 1
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, tconst ASC) AS INTEGER) AS rank FROM one
)
SELECT r.genre, r.rank, r.tconst, b.primaryTitle, r.averageRating, r.numVotes FROM ranked r LEFT JOIN title_basics b ON r.tconst = b.tconst WHERE r.rank <= 10
