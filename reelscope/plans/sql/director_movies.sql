-- director_movies: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
),
clean_people AS (
    SELECT nconst, primaryName, CASE WHEN regexp_full_match(trim(birthYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(birthYear) AS INTEGER) END AS birthYear, CASE WHEN regexp_full_match(trim(deathYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(deathYear) AS INTEGER) END AS deathYear
    FROM name_basics WHERE primaryName IS NOT NULL
),
director_movies AS (
    SELECT b.tconst, b.primaryTitle, b.genres, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear,
           r.averageRating, r.numVotes, c.director, p.primaryName, p.birthYear, p.deathYear,
           CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END - p.birthYear AS directorAge
    FROM title_basics b
    JOIN clean_ratings r ON b.tconst = r.tconst
    JOIN director_credits c ON b.tconst = c.tconst
    JOIN clean_people p ON c.director = p.nconst
    WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL AND b.genres IS NOT NULL
      AND r.numVotes >= 1000
      AND CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END - p.birthYear > 30
      AND (p.deathYear IS NULL OR CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END <= p.deathYear)
)
SELECT * FROM director_movies
